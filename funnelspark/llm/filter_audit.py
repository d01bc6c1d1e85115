"""How quality filters interact: what each would remove at every place of every order in which they could run.

Which filters a document fails makes its mask. A mask decides what happens to the document in all orders, so it has one
wide integer whose fields hold a 1 for each (order, step) at which the document is removed. Documents are counted per
part and mask, and a part's counts times those integers, added up, hold the counts of all steps side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from funnelspark.llm.common import BLANK_CLASS, written

FIELD_BYTES = 8  # counts are below 2^63, so no field runs over into the next
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a text alone, each true where the text fails.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals A-Z; D: holds a sign of markup or code.
    """
    words = F.array_remove(F.split(text, f"{BLANK_CLASS}+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(doc_id, part, good, toxic, A to E) for every row of `docs`; E: some smaller doc_id has the same text.

    A null text counts as an empty one, a null part as the empty string. Where `labels` has several rows for a document,
    one of them is enough to make it good or toxic; unlabelled documents are neither. A document without an id fails E
    never. The first document of each text is found by an aggregate and joined by its own id, so that a text with very
    many copies loads no single task.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.coalesce(part, F.lit("")).cast("string").alias("part"), text.alias("text"))
    own = written(own.select("doc_id", "part", F.sha2("text", 256).alias("digest"),
                             *[failed.alias(name) for name, failed in text_failures(F.col("text")).items()]), "failures")
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(mark)
                                           for name, mark in (("quality", "good"), ("toxic", "toxic"))])
    joined = own.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    is_copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return joined.select("doc_id", "part", F.coalesce("good", F.lit(False)).alias("good"),
                         F.coalesce("toxic", F.lit(False)).alias("toxic"), "A", "B", "C", "D", is_copy.alias("E"))


def wide_masks(filters: int, orders: Sequence[Sequence[int]]) -> list[int]:
    """Per mask (bit f: fails filter f), an integer with a field of FIELD_BYTES for each order and step.

    A field is 1 where the documents with that mask are removed: at the first step whose filter they fail.
    """
    wide = []
    for mask in range(1 << filters):
        removed_at = [order * filters + next(i for i, f in enumerate(steps) if mask >> f & 1)
                      for order, steps in enumerate(orders) if mask]
        wide.append(sum(1 << 8 * FIELD_BYTES * field for field in removed_at))
    return wide


def audit(failed: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, for a table like that of `failures`.

    kept: documents left after the step; removed: those it removes; redundant: those that fail its filter but were
    removed before; unique_fails: those that fail its filter only; good_lost and toxic_lost: good and toxic ones among
    the removed; shapley: what the step's filter removes, added up over all orders. Work behind the first count does
    not grow with the documents, only with parts and masks. An empty table gives an empty result.
    """
    n = len(filters)
    orders = list(permutations(range(n)))
    wide = wide_masks(n, orders)
    mask = sum((F.col(name).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = failed.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    names, steps = np.array(["".join(filters[f] for f in order) for order in orders]), np.array(orders)

    def unpack(rows: pd.DataFrame) -> pd.DataFrame:
        def removed(count: str) -> np.ndarray:
            packed = sum(int(times) * wide[mask] for mask, times in zip(rows["mask"], rows[count]))
            return np.frombuffer(packed.to_bytes(FIELD_BYTES * steps.size, "little"), "<i8").reshape(steps.shape)

        gone = removed("docs")
        # First in an order, a filter removes all that fail it; last, only those that fail no other.
        all_fails, unique_fails, shapley = (np.zeros(n, np.int64) for _ in range(3))
        all_fails[steps[:, 0]], unique_fails[steps[:, -1]] = gone[:, 0], gone[:, -1]
        np.add.at(shapley, steps, gone)
        columns = {"kept": rows["docs"].sum() - gone.cumsum(axis=1), "removed": gone, "redundant": all_fails[steps] - gone,
                   "unique_fails": unique_fails[steps], "good_lost": removed("good"), "toxic_lost": removed("toxic"),
                   "shapley": shapley[steps]}
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": np.repeat(names, n),
                             "step": np.tile(np.arange(1, n + 1), len(orders)),
                             **{name: values.ravel() for name, values in columns.items()}})

    return counts.groupBy("part").applyInPandas(unpack, REPORT)
