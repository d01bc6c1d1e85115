"""The corpus operators against plain versions, on small rows with odd cases. All texts are made up for the tests."""

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from funnelspark.llm import (byte_tokens, graph, language_id, license_scan, line_dedup, packing, personal_data,
                             piece_tokens, queries, simhash, topk, url_filter, vector_dedup)

DOCS = "doc_id long, text string, lang string, id string, n_lines int"  # the last two clash with names used inside


def docs(spark, texts):
    rows = [(i, t, "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df, *columns):
    return {r[0]: (r[1] if len(columns) == 2 else tuple(r[1:])) for r in df.select(*columns).collect()}


def test_components_join_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (None, 3)]
    rng.shuffle(links)
    found = by_id(graph.components(spark.createDataFrame(links, "a long, b long")), "node", "component")
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_parts_rules_and_model(spark):
    urls = ["http://A.Example.NET/en/1?x=//", "https://example.net", "no scheme", None, "http://b.org/fr/2#z", ""]
    urls += [f"http://site{i}.example.com/en/{i}" for i in range(60)]
    urls += [f"http://free-casino-{i}.example.org/{i}" for i in range(30)]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                   queries.URL_RULES)
    got = by_id(judged, "id", "host", "path", "rule", "allow")
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", True)
    assert got[1][:3] == ("example.net", "", None) and got[2][:3] == got[3][:3] == got[5][:3] == ("", "", None)
    assert got[4] == ("b.org", "/fr/2", "org/fr/", True)
    assert [got[i][3] for i in range(6, 66)] == [True] * 60 and [got[i][3] for i in range(66, 96)] == [False] * 30
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(empty, queries.URL_RULES).count() == 0


def test_only_whole_words_of_a_host_label_it(spark):
    hosts = {"soundtracks.example.org": False, "alphabets.edu": False, "free-bets.example.com": True, "bets.example": True,
             "ads.track-it.example": True, "": None}
    urls = spark.createDataFrame([(f"http://{h}/", h) for h in hosts], "url string, host string")
    assert by_id(url_filter.labelled_by_terms(urls), "url", "blocked") == {
        f"http://{h}/": blocked for h, blocked in hosts.items() if h}


def test_url_model_judges_unknown_hosts(spark):
    # Made-up hosts: unwanted pages have long hosts with digits and hyphens and many parameters, with exceptions.
    rng = random.Random(9)

    def page(i, bad):
        odd = bad != (rng.random() < 0.05)
        name = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 9)))
        host = f"{name}-{rng.randint(100, 9999)}-{name[::-1]}" if odd else name
        tail = "&".join(f"{c}={rng.randint(1, 99999)}" for c in "abcd"[:rng.randint(1, 4)]) if odd else ""
        return f"http://{host}{i}.example/{name}" + (f"?{tail}" if tail else "")

    rows = [(i, page(i, i % 3 == 0), i % 3 == 0) for i in range(900)]
    rows += [(9000, "http://" + "long-" * 20_000 + ".example/", None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    judged = url_filter.judge_urls(pages, [], labelled=pages.where("page_id < 600").select("url", "blocked"))
    got = judged.where("id >= 600").collect()
    assert len(got) == 302 and sum(r["allow"] != (r["id"] % 3 == 0) for r in got if r["id"] < 900) >= 0.9 * 300


TEXTS = ["Under the MIT License, under the mit license", "Apache License, Version 2.0", "cc-by-nc", None, "", "by nc",
         "Permission is hereby granted, free of charge, to any person or body obtaining a copy of this software and "
         "associated documentation files", "é under the\nMIT license é"]


def test_license_places(spark):
    found = by_id(license_scan.scan_licenses(docs(spark, TEXTS + TEXTS[:1])), "id", "n_words", "places")
    for i, text in enumerate(TEXTS):
        starts = sorted(p["start"] for p in found[i][1] if p["exact"])
        words, places, first, last, labels = plain.licenses(text)
        assert (found[i][0], len(starts), min(starts, default=None), max(starts, default=None)) == (
            words, places, first, last)
        assert ",".join(sorted({p["label"] for p in found[i][1] if p["exact"]})) == labels
    assert {p["label"] for p in found[6][1]} == {"mit"}  # words put in are bridged by the neighbouring diagonal
    assert license_scan.scan_licenses(docs(spark, [])).count() == 0


def test_lines_dedup_over_levels(spark, tmp_path):
    texts = [None, "", "\n\n", *[f" Menu\t\nown {i}\nMENU\n" for i in range(6)], "a\nb", "menu", "É\né"]
    rows = docs(spark, texts)
    got = by_id(line_dedup.dedup_lines(rows.drop("n_lines"), min_docs=4), "doc_id", "n_lines", "n_dropped", "text")
    assert got == dict(enumerate(plain.deduped_lines(texts, 4)))
    assert line_dedup.dedup_lines(rows, min_docs=4, counts=False).columns == rows.columns
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for i in range(5):
        runs.add(rows.where(f"doc_id % 5 = {i}"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    one = line_dedup.LineRuns(spark, str(tmp_path / "one"))
    one.add(rows)
    assert sorted(runs.frequent(4).collect()) == sorted(one.frequent(4).collect())
    brief = line_dedup.LineRuns(spark, str(tmp_path / "brief"), fanout=9, enough=2)
    for i in range(5):
        brief.add(rows.where(f"doc_id % 5 = {i}"))
    assert sorted(brief.frequent(2).collect()) == sorted(one.frequent(2).collect())
    assert brief._sum(brief.levels[0]).agg(F.sum("n_docs")).first()[0] < one._sum(one.levels[0]).agg(
        F.sum("n_docs")).first()[0]
    assert line_dedup.dedup_lines(docs(spark, []).drop("n_lines")).count() == 0


def test_tokens_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=piece_tokens.default_model())
    rng = random.Random(2)
    texts = [None, "", " ", "  a  b\tc\n\nd é 日本 x", "a" * 3000, "<s> </s> <0x0A>", "».  “x”… 😀"]
    texts += ["".join(rng.choice("ab the in\n  éx12.-") for _ in range(rng.randint(1, 200))) for _ in range(40)]
    encoded = piece_tokens.encode(docs(spark, texts))
    ids = {k: list(v) for k, v in by_id(encoded, "id", "ids").items()}
    assert ids == {i: model.encode(t or "") for i, t in enumerate(texts)}
    restored = by_id(encoded.select("id", piece_tokens.decode(F.col("ids")).alias("text")), "id", "text")
    assert restored == {i: t or "" for i, t in enumerate(texts)}
    blank, lone = (piece_tokens.load_pieces(piece_tokens.default_model()).first_byte + b for b in b" \xe6")
    odd = spark.createDataFrame([(None,), ([],), ([blank, lone],)], "ids array<int>")
    assert [r[0] for r in odd.select(piece_tokens.decode(F.col("ids"))).collect()] == ["", "", "\ufffd"]


def test_vector_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        near = rng.choice(rows)[1] if rows and i % 2 else None
        vector = [x + rng.gauss(0, 0.1) for x in near] if near else [rng.gauss(0, 1) for _ in range(6)]
        rows.append((i, rows[-3][1] if i % 11 == 10 else vector, i % 2))
    odd = [(900, None, 1), (901, [0.0] * 6, 1), (902, [1.0, None] + [0.0] * 4, 1), (903, [float("nan")] * 6, 1),
           (904, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.near_duplicates(df, cell_rows=30, part_rows=20)
    assert by_id(found, "id", "n_links", "component") == plain.vector_links(rows + odd, 0.93)
    assert found.where("kept != (id = component)").count() == 0
    assert vector_dedup.near_duplicates(df.limit(0)).count() == 0


def test_vectors_are_compared_once_and_in_double_precision(spark):
    rng = np.random.default_rng(5)
    rows = vector_dedup.unit_rows(rng.normal(size=(700, 3)))
    exact = rows @ rows.T
    least = float(exact[3, 400])  # single precision alone cannot tell which side this pair is on
    i, j = map(np.concatenate, zip(*vector_dedup.near_pairs(rows, rows, least + 1e-12, same=True)))
    assert sorted(zip(i, j)) == sorted(zip(*np.nonzero(np.triu(exact >= least + 1e-12, 1))))
    # Ten labels of 30 vectors: none fills a cell, so no vector has to visit a second one.
    table = spark.createDataFrame([(n % 10, rows[n].tolist()) for n in range(300)], "label int, vector array<double>")
    assert {size: len(cells) for size, cells in vector_dedup.fit_cells(table, 50, 256, 1000).items()} == {3: 1}


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)]
    texts = [None, "", " \n", "One two", "one TWO"]
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randint(0, 12)):
            own[rng.randrange(300)] = "new"
        texts.append(" ".join(own))
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(9)) for _ in range(60)]
    marks = [plain.fingerprint(t, 4) for t in texts]
    groups = plain.groups(len(marks), [(i, j) for i in range(len(marks)) for j in range(i)
                                       if (marks[i] ^ marks[j]).bit_count() <= 4])
    got = by_id(simhash.near_duplicates(docs(spark, texts), 4, 4), "id", "mark", "component")
    assert {i: (m % 2 ** 64, c) for i, (m, c) in got.items()} == dict(enumerate(zip(marks, groups)))
    one_unit = spark.createDataFrame([(m - 2 ** 64 if m >= 2 ** 63 else m,) for m in set(marks)], "mark long")
    parts = by_id(graph.components(simhash.near_links(one_unit, 4, unit_rows=16)), "node", "component")
    whole = by_id(graph.components(simhash.near_links(one_unit, 4)), "node", "component")
    assert parts == whole
    assert simhash.near_duplicates(docs(spark, []), 4, 4).count() == 0


def test_near_fingerprints_share_a_unit():
    rng = random.Random(6)
    for max_bits, lead in [(m, n) for m in (0, 1, 4) for n in (0, 1, 5, 12, 13, 20, 27)]:
        masks = simhash.unit_masks(max_bits, lead)
        assert all(lead <= mask.bit_count() <= lead + 3 for mask in masks)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), max_bits):
                b ^= 1 << bit
            assert any(a & mask == b & mask for mask in masks)


def test_texts_split_by_the_library_or_before_have_the_same_ids():
    rng = random.Random(6)
    ranks = byte_tokens.load_ranks(byte_tokens.default_ranks())
    whole, before = byte_tokens.encoder(ranks), byte_tokens.encoder(ranks, whole=0)
    texts = ["".join(rng.choice("ab é日\x85\u3000\x1c'tsre1٣\n\t .,😀") for _ in range(60)) for _ in range(3000)]
    assert all(whole(text) == before(text) for text in [*texts, "", " " * 100_000, " \n" * 50_000, "-" * 100_000])
    assert whole(" " * 1_000_000 + "x") == before(" " * 1_000_000 + "x")


def test_packing_keeps_every_token(spark):
    # The fourth text has no blank; the last two rows are repeated.
    texts = [None, "", "  lead", "漢字" * 400, *["w " * n for n in (1, 5, 9, 10, 11, 25, 200)], "one\n two\t"]
    rows = docs(spark, texts)
    packed = packing.pack(rows.union(rows.where("doc_id >= 10")), max_tokens=10, buckets=3, batch_tokens=20).select(
        "*", byte_tokens.decode(F.col("tokens")).alias("bytes")).collect()
    whole, batches = {}, {}
    for r in packed:
        whole.setdefault(r["doc_id"], []).append((r["piece"], bytes(r["bytes"])))
        batches.setdefault(r["batch"], []).append(r["padded_to"])
        assert len(r["tokens"]) == 4 * r["n_tokens"] and r["n_tokens"] <= r["padded_to"] <= 10
    for i, text in enumerate(texts):
        times = 1 + (i >= 10)
        assert b"".join(part for _, part in sorted(whole[i])[::times]).decode() == (text or "")
        assert [piece for piece, _ in sorted(whole[i])] == [k for k in range(len(whole[i]) // times) for _ in range(times)]
    encoding = plain.encoding()
    assert sum(r["n_tokens"] for r in packed if r["doc_id"] == 3) == len(encoding.encode_ordinary(texts[3])) > 400
    assert all(len(set(b)) == 1 and sum(b) <= 20 for b in batches.values())
    assert packing.pack(docs(spark, [])).count() == 0


def test_buckets_have_least_padding():
    from itertools import combinations

    lengths = {1: 5, 2: 1, 4: 7, 7: 2, 8: 3, 12: 1}

    def padding(ends):
        return sum(n * (min(e for e in ends if e >= x) - x) for x, n in lengths.items())

    least = min(padding((*c, 12)) for c in combinations([1, 2, 4, 7, 8], 2))
    assert padding(packing.optimal_buckets(lengths, 3)) == least


def test_personal_data_spans_and_masks(spark):
    # Addresses and numbers are invented; the card and account numbers are the usual documentation examples.
    texts = [None, "", "é a.b@c.de_f@g.hi, x@y", "1.2.3.4.5.6.7.8 256.1.1.1 000001.2.3.4", "4111 1111-1111 1111 4111111111111112",
             "+1 (425) 555-0957. +12", "IBAN GB82 WEST 1234 5698 7654 32", "SSN 123-45-6789 and", "at 123-45-6789 and",
             "1 " * 5000, "a" * 20000 + "@b" + ".c" * 5000, "x@a.b x@a.b"]
    got = by_id(personal_data.find_personal_data(docs(spark, texts)), "id", "spans")
    base = {k.name for k in personal_data.BASE_KINDS}
    for i, text in enumerate(texts):
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in got[i] if s["kind"] in base] == plain.personal_data(text)
    assert [[s["kind"] for s in got[i] if s["kind"] not in base] for i in (6, 7, 8)] == [["iban"], ["ssn"], []]
    masked = by_id(personal_data.mask_personal_data(docs(spark, texts)), "doc_id", "text")
    assert masked[0] is None and masked[1] == "" and masked[11] == "<EMAIL> <EMAIL>" and masked[7] == "SSN <SSN> and"
    assert personal_data.mask_personal_data(docs(spark, texts)).columns == docs(spark, []).columns


def test_ibans_end_by_their_country(spark):
    # Well-known sample numbers, not real accounts.
    german, grouped = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"
    texts = [f"{german} BIC COBADEFFXXX", f"{german} EUR 250", f"{german} 2024-01-02", f"{grouped} 250 EUR",
             f"BE12 {grouped} AB", f"REF BE12 IBAN {german}", f"GB82WEST12345698765432 {german} OK",
             "FR1420041010050500013M02606 BIC", "NO9386011117947 KID 12"]
    masked = by_id(personal_data.mask_personal_data(docs(spark, texts)), "doc_id", "text")
    assert [masked[i] for i in range(len(texts))] == [
        "<IBAN> BIC COBADEFFXXX", "<IBAN> EUR 250", "<IBAN> 2024-01-02", "<IBAN> 250 EUR", "BE12 <IBAN> AB",
        "REF BE12 IBAN <IBAN>", "<IBAN> <IBAN> OK", "<IBAN> BIC", "<IBAN> KID 12"]
    spans = by_id(personal_data.find_personal_data(docs(spark, texts)), "id", "spans")
    assert [(s["kind"], s["start"], s["end"]) for s in spans[0]] == [("iban", 0, 22)]


def test_texts_with_many_matches(spark):
    import time

    # Invented addresses; four times as many must take about four times as long, not sixteen times.
    texts, seconds = [" ".join(f"a{i}@b.example" for i in range(n)) for n in (10, 10_000, 40_000)], []
    for i, text in enumerate(texts):
        started = time.perf_counter()
        spans = personal_data.find_personal_data(docs(spark, texts).where(f"doc_id = {i}")).first()["spans"]
        seconds.append(time.perf_counter() - started)
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans] == plain.personal_data(text)
    assert seconds[2] < 10 * max(seconds[1], 1)


def test_context_reaches_past_other_matches(spark):
    # Numbers invented for the test. The last number of the second text stands 40 characters behind the context word.
    texts = ["SSN 123-45-6789, 234-56-7890", "SSN 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012",
             "123-45-6789, 234-56-7890 (SSN)", "123-45-6789, 234-56-7890"]
    masked = by_id(personal_data.mask_personal_data(docs(spark, texts)), "doc_id", "text")
    assert [masked[i] for i in range(4)] == [
        "SSN <SSN>, <SSN>", "SSN <SSN>, <SSN>, <SSN>, 456-78-9012", "<SSN>, <SSN> (SSN)", texts[3]]
    spans = by_id(personal_data.find_personal_data(docs(spark, texts)), "id", "spans")
    assert [[s["start"] for s in spans[i]] for i in range(4)] == [[4, 17], [4, 17, 30], [0, 13], []]


def test_held_out_languages(spark, data_dir):
    got = queries.identify_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    right = got.join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97
    none = language_id.learn_languages(docs(spark, []).select(F.col("doc_id").alias("id"), "text", "lang"))
    odd = docs(spark, [None, "", "12 !", "abc"])
    assert {r[0] for r in odd.select(language_id.language_of(spark, none)("text").alias("x")).select("x.lang").collect()} \
        == {"und"}


def test_every_language_is_learned(spark):
    # 130 made-up languages, each with letters of its own; the later ones are rarer.
    texts = [(f"l{k:03}", " ".join(chr(0x4E00 + 5 * k + (i + j) % 5) * 2 for j in range(5)))
             for k in range(130) for i in range(2 if k < 70 else 1)]
    rows = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts)],
                                 "id long, text string, lang string")
    identify = language_id.language_of(spark, language_id.learn_languages(rows))
    got = rows.select("lang", identify("text").alias("own")).select("lang", "own.lang", "own.score").collect()
    assert [r for r in got if r[0] != r[1] or r[2] < 0.9] == []


def test_top_products_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(4)] if i % 7 else [0.5] * 4) for i in range(900)]
    rows += [(2000, None), (2020, [float("inf")] * 4), (2040, [None] * 4), (2060, [1e15, 1.0, 0.0, -1.0])]
    df = spark.createDataFrame(rows, "id long, embedding array<double>").select(
        "id", topk.whole_numbers(F.col("embedding"), 64).alias("vector"))
    small = df.where("id < 2000")
    got = topk.top_products(small, small.where("id % 20 = 0"), 20, shard_rows=300, block_rows=20)
    assert {tuple(r) for r in got.collect()} == plain.top_products(rows[:900], 20)
    assert topk.top_products(df, df.where("id = 2060"), 20).count() == 20
    assert topk.top_products(df.limit(0), df.limit(0), 20).count() == 0


def test_empty_vectors_are_ranked_by_id(spark):
    rows = spark.createDataFrame([(i, []) for i in range(400)], "id long, vector array<long>")
    got = topk.top_products(rows, rows.where("id % 20 = 0"), 20).collect()
    assert {tuple(r) for r in got} == {(q, rank, i, 0) for q in range(0, 400, 20) for rank, i in enumerate(
        [i for i in range(21) if i != q][:20], 1)}


def test_repeated_queries_get_whole_lists(spark):
    rows = spark.createDataFrame([(i, [i, -i]) for i in range(100)], "id long, vector array<long>")
    queries = spark.createDataFrame([(7, [1, 0]), (7, [1, 0]), (8, [1, 0]), (8, [0, 1])], rows.schema)
    up, down = [(r + 1, 99 - r, 99 - r) for r in range(20)], [(r + 1, i, -i) for r, i in enumerate(
        i for i in range(21) if i != 8)]
    for shard_rows in (1000, 30):
        got = [tuple(r) for r in topk.top_products(rows, queries, 20, shard_rows=shard_rows).collect()]
        assert sorted(got) == sorted([(7, *r) for r in up] + [(8, *r) for r in up + down])
