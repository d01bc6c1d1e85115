"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray-code order.

A document's fingerprint has 64 bits; each is the majority of that bit over the 64-bit hashes of its word
shingles. Documents whose fingerprints differ in few bits are linked, and each connected group is a class of
near-duplicates.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from funnelspark.llm.common import BLANK_CLASS, BLANKS, ascii_lower, written
from funnelspark.llm.graph import components, join_groups

FAN = 16  # children of an index node


def majority_bits(hashes: np.ndarray | None) -> int:
    """Signed 64-bit number with each bit set that is set in over half of the hashes; 0 for none."""
    if hashes is None or not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.ascontiguousarray(hashes[at:at + 65_536], dtype=">i8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def shingle_hashes(words: Column, shingle: int) -> Column:
    """XXH64 (seed 42) of every run of `shingle` words joined by spaces; of all words where there are fewer."""
    def run(i):
        return F.concat_ws(" ", *[F.get(words, i + k) for k in range(shingle)])

    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0))),
                    lambda i: F.xxhash64(run(i))))


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, mark): the signed 64-bit fingerprint of each row's whole text; 0 where it has no words."""
    trimmed = F.btrim(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(BLANKS))

    @F.pandas_udf("long")
    def marks(hashes: pd.Series) -> pd.Series:
        return pd.Series([majority_bits(own) for own in hashes], dtype="int64")

    rows = docs.select(F.col(id_col).alias("id"), trimmed.alias("text"))
    rows = rows.select("id", F.when(F.col("text") == "", F.array().cast("array<string>"))
                       .otherwise(F.split("text", BLANK_CLASS + "+")).alias("words"))
    return rows.select("id", marks(shingle_hashes(F.col("words"), shingle)).alias("mark"))


def gray_rank(marks: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray-code sequence, where neighbours differ in one bit."""
    rank = marks.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(marks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index over Gray-sorted fingerprints: levels of (bits, mask), leaves first.

    The mask of an upper node marks the positions in which all fingerprints below it agree, bits holds their
    shared values there.
    """
    levels = [(marks, np.full(len(marks), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        bits, mask = (np.pad(x, (0, -len(x) % FAN), mode="edge").reshape(-1, FAN) for x in levels[-1])
        shared = np.bitwise_and.reduce(mask, axis=1) & ~np.bitwise_or.reduce(bits ^ bits[:, :1], axis=1)
        levels.append((bits[:, 0] & shared, shared))
    return levels


def near_pairs(left: list, right: list, max_bits: int, level: int | None = None, i=None, j=None):
    """Yield index arrays (i, j) of all leaves of two indexes that differ in at most `max_bits` bits.

    Descends both indexes together. Differences in the positions that two nodes share hold for everything below
    them, so a pair of nodes with more than `max_bits` of them is dropped with its whole group.
    """
    if level is None:
        level = max(len(left), len(right)) - 1
        for side in (left, right):  # a shorter index repeats its top
            while len(side) <= level:
                bits, mask = side[-1]
                shared = np.bitwise_and.reduce(mask) & ~np.bitwise_or.reduce(bits ^ bits[0])
                side.append((np.array([bits[0] & shared]), np.array([shared])))
        i, j = (x.ravel() for x in np.indices((len(left[level][0]), len(right[level][0]))))
    (a, mask_a), (b, mask_b) = left[level], right[level]
    near = np.bitwise_count((a[i] ^ b[j]) & mask_a[i] & mask_b[j]) <= max_bits
    i, j = i[near], j[near]
    if level == 0:
        yield i, j
        return
    child = np.arange(FAN)
    for at in range(0, len(i), 4096):
        below_i = (i[at:at + 4096, None, None] * FAN + child[:, None]).repeat(FAN, axis=2).ravel()
        below_j = (j[at:at + 4096, None, None] * FAN + child).repeat(FAN, axis=1).ravel()
        real = (below_i < len(left[level - 1][0])) & (below_j < len(right[level - 1][0]))
        yield from near_pairs(left, right, max_bits, level - 1, below_i[real], below_j[real])


def unit_masks(max_bits: int, lead: int) -> list[int]:
    """Masks of about `lead` bits, of which two fingerprints within `max_bits` bits agree on one at least.

    Of `max_bits` + k pieces of the 64 bits, any two such fingerprints agree on k. A mask takes the leading bits of k
    pieces; the fewest that hold `lead` bits are used, as each fingerprint is dealt once per mask.
    """
    agreeing = next((k for k in range(1, 5) if k * (64 // (max_bits + k)) >= lead), 4)
    pieces = max_bits + agreeing
    width = min(64 // pieces, -(-lead // agreeing))
    return [sum((1 << width) - 1 << 64 * i // pieces for i in chosen) for chosen in combinations(range(pieces), agreeing)]


def near_links(marks: DataFrame, max_bits: int, unit_rows: int = 8192) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints `mark` into the groups of those within `max_bits` bits.

    Each fingerprint is dealt once per mask of `unit_masks`, by its bits under the mask, and compared only within that
    unit. Masks grow with the number of fingerprints, so that units stay at about `unit_rows`. A unit beyond that (many
    fingerprints share those bits) is cut into parts, and every two parts meet in a task of their own, so no task holds
    the whole unit. A task returns a forest, at most one link per fingerprint and part, not all pairs.
    """
    lead = max(0, math.ceil(math.log2(max(1, 2 * marks.count() / unit_rows))))
    masks = unit_masks(max_bits, lead)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    units = F.array(*[F.col("mark").bitwiseAND(F.lit(mask).cast("long")) for mask in signed])
    dealt = marks.select("mark", F.posexplode(units).alias("piece", "unit"))
    # At most one row per mask and value of its bits: few as long as `lead` is small.
    sizes = (dealt.groupBy("piece", "unit").count()
             .select("piece", "unit", F.ceil(F.col("count") / unit_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("mark"), "parts").cast("int")
    met = (dealt.join(sizes if lead > 14 else F.broadcast(sizes), ["piece", "unit"])
           .withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("piece", "unit", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "part", "mark"))

    def link(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        marks = rows["mark"].to_numpy().view(np.uint64)
        side = rows["part"].to_numpy() == key[3]
        sides = [np.flatnonzero(side)] if key[2] == key[3] else [np.flatnonzero(~side), np.flatnonzero(side)]
        sides = [x[np.argsort(gray_rank(marks[x]))] for x in sides]
        group = np.arange(len(marks))
        if all(map(len, sides)):
            for i, j in near_pairs(index_levels(marks[sides[0]]), index_levels(marks[sides[-1]]), max_bits):
                group = join_groups(group, sides[0][i], sides[-1][j])
        linked = group != np.arange(len(group))
        signed = rows["mark"].to_numpy()
        return pd.DataFrame({"a": signed[linked], "b": signed[group[linked]]})

    return met.groupBy("piece", "unit", "low", "high").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, mark, component): every row's fingerprint and the smallest id of its near-duplicate group.

    Rows with a null or blank text have fingerprint 0 and are linked like any other. Rows with equal fingerprints
    are collapsed first, so a group of copies of any size costs one index entry. Repeated rows share a component;
    the smallest non-null id names it (null where the group has no other). An empty table gives an empty result.
    """
    marks = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = written(marks.groupBy("mark").agg(F.min("id").alias("first")), "classes")
    groups = components(near_links(classes.select("mark"), max_bits))
    joined = (classes.join(groups, classes["mark"] == groups["node"], "left")
              .select("mark", "first", F.coalesce("component", "mark").alias("group")))
    names = joined.groupBy("group").agg(F.min("first").alias("component"))
    named = written(joined.join(names, "group").select("mark", "component"), "classes")
    return marks.join(named, "mark").select("id", "mark", "component")
