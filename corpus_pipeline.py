"""Corpus pipeline: from crawled documents to packed training batches.

`STAGES` lists the steps in order. Each takes (spark, docs, tables_dir) and returns what it keeps of `docs`; all but
the last return the columns they got. `run` stores each step's result in the shared checkpoint folder and reads it
back for the next, so a lost executor or a failed step never repeats the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from funnelspark.llm import language_id, line_dedup, packing, personal_data, simhash
from funnelspark.llm.common import read_table, written


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date with the text, where the table has that column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, least_score: float = 0.2) -> DataFrame:
    """Drop documents in no known language: without any letter, or with few n-grams of the language nearest to them.

    `least_score` is the lowest share of known n-grams to keep, from 0 (all documents with a letter) to 1. At 0.2, clean
    texts of every labelled language stay; texts of a language that no label names may go, so set it to 0 where labels
    leave out languages that the corpus should have.
    Languages are learned from the `lang` column. Where it teaches none, as when all its values are null, only
    documents without any letter are dropped.
    """
    known = docs.select(F.col("doc_id").alias("id"), "text", "lang")
    learned = language_id.learn_languages(known)
    if not learned.slots.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identify = language_id.language_of(spark, learned)
    own = F.struct(*docs.columns).alias("row")
    judged = docs.select(own, identify("text").alias("own"))
    return judged.where((F.col("own.lang") != language_id.UNKNOWN) & (F.col("own.score") >= least_score)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines found in ten or more documents; documents stay, if only with an empty text."""
    return _with_lengths(line_dedup.dedup_lines(docs, min_docs=10, counts=False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, once if its row is repeated.

    Documents are told apart by id and text, so different texts under one id are judged on their own.
    """
    rows = docs.select(F.struct("doc_id", F.xxhash64("text")).alias("key"), "text",
                       F.struct(*docs.columns).alias("row"))
    found = simhash.near_duplicates(rows.select("key", "text"), shingle=4, max_bits=4, id_col="key")
    judged = written(found.groupBy("id").agg(F.bool_and(F.col("id") == F.col("component")).alias("first"),
                                             F.count("*").alias("times")).where("not first or times > 1"), "copies")
    single = rows.join(judged, rows["key"] == judged["id"], "left_anti")
    repeated = rows.join(judged.where("first"), rows["key"] == judged["id"], "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_lengths(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts, cut them into sequences and group these into batches with little padding.

    Of the documents' columns only doc_id is left, beside the tokens and their place; see `packing.pack`.
    """
    return packing.pack(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
