"""Column and job helpers checked against brute-force versions on small made-up rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from funnelspark.functions.ranking import top_k_ranked
from funnelspark.sources import parallel


def brute_rank(values):
    """rank() by value descending: one plus the number of strictly larger values (NULLs rank last)."""
    present = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(len(present) + 1)
        else:
            out.append(1 + sum(1 for w in present if w > v))
    return out


@pytest.mark.parametrize("seed,k", [(0, 1), (1, 3), (2, 5), (3, 40)])
def test_top_k_ranked_matches_rank_over_everything(spark, seed, k):
    rng = random.Random(seed)
    # Made-up revenue values with many ties and a few NULLs.
    rows = [(i, rng.choice([None, 0.0, 1.0, 1.0, 2.5, 7.0, 7.0, 9.0])) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, rev double")
    got = [(r["id"], r["rev"], r["revenue_rank"])
           for r in top_k_ranked(df, k, F.col("rev"), [F.col("id")], "revenue_rank").collect()]
    ranks = dict(zip([i for i, _ in rows], brute_rank([v for _, v in rows])))
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))[:k]
    assert got == [(i, v, ranks[i]) for i, v in ordered]


def test_run_all_keeps_order_and_isolates_failures():
    def boom():
        raise ValueError("made-up failure")

    out = parallel.run_all({"a": lambda: 1, "b": boom, "c": lambda: 3}, max_parallel=2)
    assert list(out) == ["a", "b", "c"]
    assert out["a"] == 1 and out["c"] == 3 and isinstance(out["b"], ValueError)
    with pytest.raises(ValueError):
        parallel.run_all_or_raise({"a": lambda: 1, "b": boom})
    assert parallel.run_all({}) == {}


def test_jobs_from_threads_share_one_session(spark):
    frames = {f"n{i}": (lambda i=i: spark.range(0, 1000 * (i + 1)).agg(F.sum("id")).first()[0]) for i in range(6)}
    out = parallel.run_all_or_raise(frames, max_parallel=3)
    assert out == {f"n{i}": sum(range(1000 * (i + 1))) for i in range(6)}


def test_sizing_keeps_partitions_small_at_any_input(spark, data_dir):
    import os

    from funnelspark import session

    small = session.sizing_conf(10 * session.MIB)
    assert small["spark.sql.shuffle.partitions"] == "8"
    for size in (10 * 1024 ** 4, 100 * 1024 ** 4):
        assert int(session.sizing_conf(size)["spark.sql.shuffle.partitions"]) == size * 2 // (256 * session.MIB) + 1
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        base = os.path.join(data_dir, "sf0.01")
        conf = session.size_for_tables(spark, base)
        listed = sum(os.path.getsize(os.path.join(base, f"{n}.parquet"))
                     for n in ("touchpoints", "contacts", "opportunities", "accounts", "campaigns", "deal_updates"))
        assert session.stored_bytes(spark, os.path.join(base, "touchpoints.parquet")) == \
            os.path.getsize(os.path.join(base, "touchpoints.parquet"))
        assert conf == session.sizing_conf(listed)
        assert spark.conf.get("spark.sql.shuffle.partitions") == conf["spark.sql.shuffle.partitions"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_touch_key_orders_like_timestamp_then_id_and_decodes(spark):
    import datetime as dt

    from funnelspark.operators.prepare import touch_key, touch_key_id

    # Made-up touches at the edges: before the epoch, equal timestamps, extreme and negative ids.
    rows = [(dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -3), (dt.datetime(2024, 3, 10, 2, 30), 5),
            (dt.datetime(2024, 3, 10, 2, 30), 9223372036854775807), (dt.datetime(2024, 3, 10, 2, 30), -9223372036854775808),
            (dt.datetime(2024, 3, 10, 2, 30, 0, 1), 0), (dt.datetime(9999, 12, 31, 23, 59, 59), 1),
            (dt.datetime(1900, 1, 1), 7)]
    df = spark.createDataFrame(rows, "touchpoint_timestamp timestamp_ntz, touchpoint_id long")
    got = df.select("touchpoint_timestamp", "touchpoint_id", touch_key().alias("k")).collect()
    assert [(r[0], r[1]) for r in sorted(got, key=lambda r: r["k"])] == sorted(rows)
    decoded = df.select("touchpoint_id", touch_key_id(touch_key()).alias("back")).collect()
    assert all(r["touchpoint_id"] == r["back"] for r in decoded)
