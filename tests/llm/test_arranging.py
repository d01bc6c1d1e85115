"""Filter audit, byte-level tokens and fill-in-the-middle against plain versions. All texts are made up for the tests."""

import random

import plain
import pytest
from pyspark.sql import functions as F

from funnelspark.llm import byte_tokens, fill_in_middle, filter_audit, queries

ODD = [None, "", " ", "a", "It's  we'll'll don'T\r\n\n x", "日本語、テキスト。" * 3, "é   \x1c\x85 ½ ٣٤ 😀👍🏽", "<|endoftext|>",
       "\n \n\n  b", "'re", "﻿​", "a" * 3000, " " * 700, "'s" * 400, "x<S>y", "<P", "S>"]


def table(spark, path, **frames):
    for name, rows in frames.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def documents(spark, texts, sources=(None, "a", "b")):
    rows = [(i, text, sources[i % len(sources)], "clash", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, n long").repartition(3)


def test_byte_tokens_equal_the_library(spark, tmp_path):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["ab ", "'s", "'", " ", "\n", "12", "é", "…", "日"]) for _ in range(rng.randint(1, 300)))
                   for _ in range(60)]
    whole = plain.encoding()
    expected = {i: whole.encode_ordinary(text or "") for i, text in enumerate(texts)}
    docs = documents(spark, texts)
    for chunk, overlap in ((65_536, 1024), (50, 12), (7, 5)):
        encoded = byte_tokens.encode(docs, chunk=chunk, overlap=overlap).select(
            "id", "tokens", byte_tokens.decode(F.col("tokens")).alias("bytes")).collect()
        assert len(encoded) == len(texts)
        for r in encoded:
            ids = [int.from_bytes(r["tokens"][i:i + 4], "little") for i in range(0, len(r["tokens"]), 4)]
            assert ids == expected[r["id"]], texts[r["id"]]
            assert bytes(r["bytes"]).decode() == (texts[r["id"]] or "")
    report = queries.tokenize_bytes(spark, table(spark, tmp_path, documents=docs)).collect()
    for r in report:
        ids = b"".join(i.to_bytes(4, "little") for i in expected[r["doc_id"]])
        assert tuple(r)[1:] == (len(ids) // 4, plain.sha256(ids), plain.digest(texts[r["doc_id"]] or ""))


def test_repeated_and_missing_rows_are_encoded(spark):
    long = "one two, three " * 20
    rows = spark.createDataFrame([(1, long), (1, long), (1, long + "x"), (None, long), (None, None)], "doc_id long, text string")
    got = byte_tokens.encode(rows, chunk=40, overlap=10).select("id", byte_tokens.decode(F.col("tokens")).alias("b"))
    assert sorted((r[0] or 0, bytes(r[1]).decode()) for r in got.collect()) == sorted(
        [(1, long), (1, long), (1, long + "x"), (0, long), (0, "")])
    assert byte_tokens.encode(rows.limit(0)).count() == 0


def test_chunks_meet_at_pieces(spark):
    text = "Some words, 12 numbers; and more. " * 30
    chunks = [(0, n, c) for n, c in enumerate(byte_tokens.chunks_of(text, 100, 20))]
    runs = byte_tokens.stitched(spark.createDataFrame(chunks, "key long, nth int, chunk string"), 100, 20).collect()
    assert len(runs) == len(chunks) and "".join(r["text"] for r in sorted(runs, key=lambda r: r["run"])) == text
    pieces = [p for r in sorted(runs, key=lambda r: r["run"]) for p in byte_tokens.SPLIT.findall(r["text"])]
    assert pieces == byte_tokens.SPLIT.findall(text)


def test_infilling_forms(spark, tmp_path):
    texts = ODD + [f"tëxt {i} " * (i % 7) for i in range(200)]
    path = table(spark, tmp_path, documents=documents(spark, texts))
    got = {r[0]: tuple(r)[1:] for r in queries.rearrange_for_infilling(spark, path).collect()}
    assert got == {i: plain.infilling(i, text) for i, text in enumerate(texts)}
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.arrange(documents(spark, [])).count() == 0
    none = spark.createDataFrame([(None, "text")], "doc_id long, text string")
    assert fill_in_middle.arrange(none).select(fill_in_middle.render(F.col("text"), F.col("spans"))).count() == 1


def test_filter_audit(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", *[" ".join(rng.choice(["a", "B", "c#", "word", f"w{rng.random()}"]) for _ in range(rng.randint(1, 120)))
                         for _ in range(60)]]
    texts += texts[:30] + [" ".join(f"w{i}" for i in range(60))] * 4
    docs = documents(spark, texts)
    good, toxic = set(range(0, len(texts), 3)), set(range(0, len(texts), 5))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic) or None) for i in range(len(texts) + 5)] + [(3, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    got = queries.audit_filters(spark, table(spark, tmp_path, documents=docs, labels=labels)).collect()
    parts = [(i, text, (None, "a", "b")[i % 3]) for i, text in enumerate(texts)]
    assert len(got) == 3 * 600 and {tuple(r) for r in got} == plain.audited(parts, good, toxic)
    assert filter_audit.audit(filter_audit.failures(docs.limit(0), labels)).count() == 0


def test_wide_counts_do_not_run_over(spark):
    # Counts near 2^31 are beyond the rows a test can hold, so masks are weighed here as the report does it.
    orders = [(0, 1), (1, 0)]
    total = 2 ** 62 * sum(filter_audit.wide_masks(2, orders)[1:3])
    fields = [total >> 64 * i & 2 ** 64 - 1 for i in range(4)]
    assert fields == [2 ** 62] * 4
