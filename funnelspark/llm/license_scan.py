"""License statements in text by diagonal voting.

Every run of three words of a document that also stands in a license template is a vote for a diagonal: the
place where the template would begin. A template that stands in the text verbatim has all its votes on one
diagonal; words put in or left out move the rest to a neighbouring one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from funnelspark.llm.common import ascii_lower

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a license statement in lower case, 3 to 65 of them. An `exact` one must stand word for word."""

    label: str
    words: str
    exact: bool = False


PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)
# Sentences by which works commonly name their license.
STATEMENTS = (
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance "
                         "with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    Template("reserved", "all rights reserved"),
)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(gram_hash, gram, template, place, vote): every run of words of every template; vote has the bit of its place."""
    texts = F.array(*[F.lit(t.words) for t in templates])
    runs = (spark.range(1).select(F.posexplode(texts).alias("template", "words"))
            .select("template", F.split("words", " ").alias("words"))
            .select("template", F.posexplode(grams_of(F.col("words"))).alias("place", "gram")))
    return runs.select(F.xxhash64("gram").alias("gram_hash"), "gram", "template", "place",
                       F.expr("shiftleft(1L, place)").alias("vote"))


def grams_of(words: Column) -> Column:
    return F.when(F.size(words) >= GRAM, F.transform(
        F.slice(words, 1, F.size(words) - GRAM + 1),
        lambda word, i: F.concat_ws(" ", word, *[F.get(words, i + k) for k in range(1, GRAM)])))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + STATEMENTS, least: float = 0.8,
                  slack: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, places) for every row; places is an array of (label, exact, start, score), in no order.

    `start` counts words from 0. Exact templates count where all their words stand in a row. For others, diagonals at
    most `slack` words apart are merged, and the share of the template's runs found there is the score, `least` at
    least. The templates are a short fixed list, so they are broadcast and no text is shuffled. A null or empty text
    has no words. Repeated rows each give a row; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       words_of(F.col(text_col)).alias("words"))
    runs = F.broadcast(template_grams(docs.sparkSession, templates))
    grams = rows.select("id", "text_hash", F.posexplode(grams_of(F.col("words"))).alias("at", "word_run"))
    # The hash finds the template's run, the words themselves confirm it.
    votes = grams.join(runs, (F.xxhash64("word_run") == F.col("gram_hash")) & (F.col("word_run") == F.col("gram")))
    own = ["id", "text_hash", "template"]
    diagonals = votes.groupBy(*own, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or("vote").alias("found"))
    order = Window.partitionBy(*own).orderBy("diagonal")
    exact = F.get(F.array(*[F.lit(t.exact) for t in templates]), F.col("template"))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True)) | exact
    merged = (diagonals.withColumn("apart", apart).withColumn("group", F.count_if("apart").over(order))
              .groupBy(*own, "group").agg(F.min("diagonal").alias("start"), F.bit_or("found").alias("found")))
    length = F.get(F.array(*[F.lit(len(t.words.split()) - GRAM + 1) for t in templates]), F.col("template"))
    label = F.get(F.array(*[F.lit(t.label) for t in templates]), F.col("template"))
    places = (merged.withColumn("score", F.bit_count("found") / length)
              .where((F.col("score") >= least) & (~exact | (F.col("score") == 1)))
              .groupBy("id", "text_hash").agg(F.collect_list(F.struct(
                  label.alias("label"), exact.alias("exact"), F.greatest("start", F.lit(0)).cast("long").alias("start"),
                  "score")).alias("places")))
    counted = rows.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    return (counted.join(places, counted["id"].eqNullSafe(places["id"])
                         & counted["text_hash"].eqNullSafe(places["text_hash"]), "left")
            .select(counted["id"], "n_words", F.coalesce("places", F.array().cast(
                "array<struct<label:string,exact:boolean,start:bigint,score:double>>")).alias("places")))
