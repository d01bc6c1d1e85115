"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each slot of the filter holds one bit per language, in as many 64-bit masks as the languages need. The slots of an n-gram, combined with AND, give every language
that contains it (and, rarely, one that does not). A text belongs to the language that contains most of its
n-grams, after the false positives expected from each language's fill are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

SLOTS = 1 << 20
MASK_BITS = 64
SIZES = (3, 4)
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_hashes(text: str | None):
    """Yield arrays of 64-bit hashes of the text's n-grams: lower-cased words with a blank on each side."""
    text = (text or "").lower()
    for at in range(0, len(text), 1 << 20):  # very long texts in pieces that overlap by an n-gram
        codes = np.frombuffer(text[at:at + (1 << 20) + SIZES[-1]].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)[letter | np.r_[False, letter[:-1]]]
        codes = np.r_[32, codes, 32].astype(np.uint64)
        for size in SIZES:
            if len(codes) < size:
                continue
            mixed = np.full(len(codes) - size + 1, size, np.uint64)
            for k in range(size):
                mixed = (mixed ^ codes[k:len(codes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield mixed


def slots_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.uint64(SLOTS - 1)
    return (hashes & last).astype(np.int64), (hashes >> np.uint64(40) & last).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]  # most common first: ties go to the more common language
    slots: np.ndarray  # one row of masks for every 64 languages

    def counts(self, masks: np.ndarray) -> np.ndarray:
        """For each language, how many columns of `masks` have its bit."""
        return np.array([np.count_nonzero(masks[k // MASK_BITS] & np.uint64(1 << k % MASK_BITS))
                         for k in range(len(self.languages))])

    def false_positives(self) -> np.ndarray:
        return (self.counts(self.slots) / SLOTS) ** 2

    def shares(self, text: str | None, false_positives: np.ndarray) -> np.ndarray | None:
        """Each language's share of the text's n-grams, corrected; None for a text without letters."""
        hits, n = np.zeros(len(self.languages)), 0
        for hashes in gram_hashes(text):
            one, two = slots_of(hashes)
            hits += self.counts(self.slots[:, one] & self.slots[:, two])
            n += len(hashes)
        return np.clip((hits / n - false_positives) / (1 - false_positives), 0, 1) if n else None


def learn_languages(docs: DataFrame, docs_per_language: int = 4000, contrast: float = 0.05) -> LanguageFilter:
    """Fit the filter on (id, text, lang) rows with a known language.

    At most about `docs_per_language` documents of each language are read, chosen by a hash of their id; their
    whole texts count. An n-gram belongs to a language if its frequency there is at least `contrast` of its highest
    frequency in any language. Every language is learned; 64 of them take 8 MB. Rows with a null language or text are
    ignored; without any rows no language is known.
    """
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in counts]
    slots = np.zeros((-(-len(languages) // MASK_BITS), SLOTS), np.uint64)
    if not languages:
        return LanguageFilter(languages, slots)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], docs_per_language / r["count"])])
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def count(batches):
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                parts = [h for text in texts for h in gram_hashes(text)]
                if parts:
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    grams = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
             .groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    totals = chosen.groupBy("lang").agg(F.sum(F.length("text")).alias("total"))
    # At most one frequency per language stands behind an n-gram.
    rates = (grams.join(F.broadcast(totals), "lang").groupBy("gram")
             .agg(F.collect_list(F.struct("lang", (F.col("n") / F.col("total")).alias("rate"))).alias("rates"))
             .select("gram", F.explode(F.filter("rates", lambda x: x["rate"] >= contrast * F.array_max(
                 F.transform("rates", lambda y: y["rate"])))).alias("own")))
    places = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    last = F.lit(SLOTS - 1)
    slot = F.array(F.col("gram").bitwiseAND(last), F.shiftrightunsigned("gram", 40).bitwiseAND(last))
    masks = (rates.select(slot.alias("slots"), F.element_at(places, F.col("own.lang")).alias("place"))
             .select(F.explode("slots").alias("slot"), F.floor(F.col("place") / MASK_BITS).alias("part"),
                     F.expr(f"shiftleft(1L, place % {MASK_BITS})").alias("bit"))
             .groupBy("part", "slot").agg(F.bit_or("bit").alias("mask"))).toPandas()  # at most SLOTS rows a part
    slots[masks["part"].to_numpy(np.int64), masks["slot"].to_numpy(np.int64)] = \
        masks["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, slots)


def language_of(spark: SparkSession, learned: LanguageFilter):
    """A column function text -> (lang, score): the language and its corrected share of the text's n-grams.

    `und` with score 0 for a null text, a text without letters, or when no language is known.
    """
    shared, rates = spark.sparkContext.broadcast(learned), learned.false_positives()

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        own, out = shared.value, []
        for text in texts:
            shares = own.shares(text, rates) if own.languages else None
            best = None if shares is None else int(np.argmax(shares))
            out.append((UNKNOWN, 0.0) if best is None else (own.languages[best], float(shares[best])))
        return pd.DataFrame(out, columns=["lang", "score"])

    return identify
