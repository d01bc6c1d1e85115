import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_clean_without_losing_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").withColumn("text_hash", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir)
        assert after.columns == docs.columns
        after = after.cache()
        assert docs.count() * 0.8 <= after.count() <= docs.count(), name
        docs = after
    assert docs.where("text is null").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_whole_run(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.columns == ["doc_id", "piece", "tokens", "n_tokens", "padded_to", "batch"]
    kept = packed.select("doc_id").distinct()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    assert docs.count() * 0.5 <= kept.count() <= docs.count()
    assert packed.where("n_tokens > padded_to or padded_to > 2048").count() == 0


def test_lowest_language_score(spark):
    # Texts are made up for the test; the last is in a language without labels.
    texts = [("plain words of one tongue " * 3, "en")] * 3 + [("ꙮꙗꙋ ꙁꙃ ꙅꙇ", None), ("12", None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
    kept = [sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "", least).collect())
            for least in (0.2, 0.0)]
    assert kept == [[0, 1, 2], [0, 1, 2, 3]]


def test_empty_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    assert docs.count() == 0


def test_corpus_without_language_labels_stays(spark):
    # Texts are made up for the test. The second column has a label, but on a text that teaches nothing.
    texts = ["A plain text.", "Ein schlichter Text.", "простой текст", "12 + 3 = 15", "", None]
    for labels in ([None] * 6, [None, None, None, "en", None, None]):
        docs = spark.createDataFrame(list(zip(range(6), texts, labels)), "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_one_document_of_each_group_stays(spark):
    # Texts are made up for the test. Id 2 stands for a copy and for a text of its own; id 1 has a repeated row.
    one, two, three = ("alpha beta gamma delta", "red green blue black white", "north south east west up down")
    rows = [(1, one, "a"), (1, one, "a"), (2, one, "b"), (2, two, "c"), (3, two, "d"),
            (None, three, "e"), (5, three, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["key"] for r in kept.collect()) == ["a", "c", "e"]
