"""Fill-in-the-middle: texts rearranged so that a model learns to write the part between a beginning and an end.

A document is a piece table: a short list of spans over two buffers that never change, its own text and the
sentinels. Cutting splits a span, an arrangement permutes spans, and the same steps over an arranged text, backwards,
restore the document. Texts are only built where they are wanted; digests read the spans one after the other.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
SENTINEL_TEXT = "".join(SENTINELS)
PLAIN, PSM, SPM = "plain", "psm", "spm"
# The order of the parts in each form, each part behind its sentinel.
ORDERS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class Shares:
    """Per cent of the documents that are rearranged, and per cent of those whose suffix comes first."""

    arranged: int = 90
    suffix_first: int = 20


def span(start: Column, length: Column, sentinel: bool = False) -> Column:
    """`length` code points from `start` (from 0) of the text, or of the sentinels."""
    return F.struct(F.lit(sentinel).alias("sentinel"), start.cast("int").alias("start"),
                    length.cast("int").alias("length"))


def sentinel(name: str) -> Column:
    return span(F.lit(SENTINEL_TEXT.index(name)), F.lit(len(name)), sentinel=True)


def numbers_of(doc_id: Column, seed: int) -> Column:
    """Four whole numbers below 2^32 that depend on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.transform(F.array(*map(F.lit, range(1, 33, 8))),
                       lambda at: F.conv(F.substring(digest, at, F.lit(8)), 16, 10).cast("long"))


def arrange(docs: DataFrame, seed: int = 1, shares: Shares = Shares(), id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """(id, text, n, form, prefix_chars, middle_chars, spans) for every row; `spans` give the arranged text.

    Two cuts, anywhere in the text's `n` code points, make prefix, middle and suffix, of which any may be empty. `psm`
    texts have the order prefix, suffix, middle, `spm` texts suffix, prefix, middle. An empty or null text, one that
    holds a sentinel itself, and a share of all others stay `plain`: their spans are the whole text. The choice
    depends on the seed and the id, so repeated ids are cut alike and a repeated run gives the same result. An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.length(text).alias("n"),
                       numbers_of(F.col(id_col), seed).alias("h"))
    holds_sentinel = F.col("text").rlike("|".join(SENTINELS))
    is_plain = (F.col("n") == 0) | (F.col("h")[2] % 100 >= shares.arranged) | holds_sentinel
    one, other = (F.col("h")[i] % (F.col("n") + 1) for i in (0, 1))
    cut = rows.select("id", "text", "n", F.when(is_plain, PLAIN).when(F.col("h")[3] % 100 < shares.suffix_first, SPM)
                      .otherwise(PSM).alias("form"), F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
    low, high, n = F.col("low"), F.col("high"), F.col("n")
    parts = {PREFIX: span(F.lit(0), low), MIDDLE: span(low, high - low), SUFFIX: span(high, n - high)}
    spans = F.when(F.col("form") == PLAIN, F.array(span(F.lit(0), n)))
    for form, order in ORDERS.items():
        spans = spans.when(F.col("form") == form, F.array(*[s for name in order for s in (sentinel(name), parts[name])]))
    own = F.col("form") != PLAIN
    return cut.select("id", "text", n.cast("long").alias("n"), "form", F.when(own, low).alias("prefix_chars"),
                      F.when(own, high - low).alias("middle_chars"), spans.alias("spans"))


def render(text: Column, spans: Column) -> Column:
    """The text that the spans describe."""
    return F.array_join(F.transform(spans, lambda s: F.when(s["sentinel"], F.lit(SENTINEL_TEXT)).otherwise(text)
                                    .substr(s["start"] + 1, s["length"])), "")


def restoring_spans(arranged: Column, form: Column) -> Column:
    """Spans over an arranged text of this form that give its document again.

    The sentinels in the text show the parts: a document that holds one itself is never arranged.
    """
    spans = F.when(form == PLAIN, F.array(span(F.lit(0), F.length(arranged))))
    for name, order in ORDERS.items():
        starts = [F.instr(arranged, mark) - 1 for mark in order]
        parts = {mark: span(start + len(mark), end - start - len(mark))
                 for mark, start, end in zip(order, starts, [*starts[1:], F.length(arranged)])}
        spans = spans.when(form == name, F.array(parts[PREFIX], parts[MIDDLE], parts[SUFFIX]))
    return spans


@F.pandas_udf(StringType())
def digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """SHA-256, in lower-case hexadecimal digits, of the text that the spans describe, without building that text."""
    def of(text: str, own: list[dict]) -> str:
        found = hashlib.sha256()
        for s in own:
            buffer = SENTINEL_TEXT if s["sentinel"] else text
            found.update(buffer[s["start"]:s["start"] + s["length"]].encode())
        return found.hexdigest()

    return pd.Series(map(of, texts, spans), dtype=object)
