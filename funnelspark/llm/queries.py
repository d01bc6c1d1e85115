"""Runnable corpus jobs: each takes a session and a folder of tables and returns its report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from funnelspark.llm import (byte_tokens, fill_in_middle, filter_audit, language_id, license_scan, line_dedup, packing,
                             personal_data, piece_tokens, simhash, topk, url_filter, vector_dedup)
from funnelspark.llm.common import read_table

URL_RULES = [url_filter.Rule("net/", allow=False), url_filter.Rule("example.net/en/", allow=True),
             url_filter.Rule("example.com/de/", allow=False), url_filter.Rule("org/fr/", allow=True)]


def filter_urls(spark: SparkSession, path: str) -> DataFrame:
    """Verdict on every page's URL, by the listed hosts or else by the trained model."""
    judged = url_filter.judge_urls(read_table(spark, path, "pages").select("page_id", "url"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule",
                         F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"), "score")


def scan_licenses(spark: SparkSession, path: str) -> DataFrame:
    """License statements of every document: how many, where the first and last stand, and their labels."""
    scanned = license_scan.scan_licenses(read_table(spark, path, "documents").select("doc_id", "text"))
    exact = F.filter("places", lambda p: p["exact"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return scanned.select(
        F.col("id").alias("doc_id"), "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda p: p["start"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def dedup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Drop the lines found in ten or more documents; per document how many went, and a digest of what is left."""
    kept = line_dedup.dedup_lines(read_table(spark, path, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenize_documents(spark: SparkSession, path: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    encoded = piece_tokens.encode(docs.select(F.struct("doc_id", "text").alias("own"), "text"), id_col="own")
    text = F.translate(F.coalesce("id.text", F.lit("")), piece_tokens.SPACE, " ")
    return encoded.select("id.doc_id", F.size("ids").alias("n_tokens"), F.col("ids").alias("token_ids"),
                          (piece_tokens.decode(F.col("ids")) == text).alias("restored"))


def dedup_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near-equal embeddings of one label, and the one of each group that is kept."""
    found = vector_dedup.near_duplicates(read_table(spark, path, "embeddings"), least=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def dedup_by_simhash(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, path, "documents").select("doc_id", "text"), shingle=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def pack_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document as padded sequences in training batches."""
    return packing.pack(read_table(spark, path, "documents").select("doc_id", "text"))


def find_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, path, "documents").select("doc_id", "text"))
    base = [k.name for k in personal_data.BASE_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, base),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id; documents without an id are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def identify_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, path, "documents").select("doc_id", "text", "lang")
    learned = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))).withColumnRenamed("doc_id", "id"))
    identify = language_id.language_of(spark, learned)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify("text").alias("own"))
            .select("doc_id", "held_out", F.col("own.lang").alias("lang_pred"), "own.score"))


def top_vectors(spark: SparkSession, path: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the highest inner product in whole numbers."""
    rows = read_table(spark, path, "embeddings").select(
        F.col("vec_id").alias("id"), topk.whole_numbers(F.col("embedding"), 64).alias("vector"))
    found = topk.top_products(rows, rows.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def audit_filters(spark: SparkSession, path: str) -> DataFrame:
    """What five quality filters remove from each source, for every order in which they could run."""
    failed = filter_audit.failures(read_table(spark, path, "documents").select("doc_id", "text", "source"),
                                   read_table(spark, path, "labels"))
    return filter_audit.audit(failed)


def tokenize_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Number of byte-level tokens of every document, with digests of the ids and of the bytes they decode to."""
    encoded = byte_tokens.encode(read_table(spark, path, "documents").select("doc_id", "text"))
    return encoded.select(F.col("id").alias("doc_id"),
                          (F.octet_length("tokens") / byte_tokens.TOKEN_BYTES).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(byte_tokens.decode(F.col("tokens")), 256).alias("decoded_sha256"))


def rearrange_for_infilling(spark: SparkSession, path: str) -> DataFrame:
    """Every document in its fill-in-the-middle form, with digests of the arranged and of the restored text."""
    cut = fill_in_middle.arrange(read_table(spark, path, "documents").select("doc_id", "text"))
    arranged = cut.withColumn("arranged", fill_in_middle.render(F.col("text"), F.col("spans")))
    restoring = fill_in_middle.restoring_spans(F.col("arranged"), F.col("form"))
    return arranged.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                           fill_in_middle.digest("text", "spans").alias("output_sha256"),
                           fill_in_middle.digest("arranged", restoring).alias("restored_sha256"))
