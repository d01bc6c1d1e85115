"""Sinks and streams: ingest, extracts, reports, deal merge and the touch streams round-trip exactly."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import opportunities, touchpoints, ts
from funnelspark import jobs
from funnelspark.sources.extracts import write_csv
from funnelspark.sources import deals, extracts, ingest
from funnelspark.sources.tables import MissingColumnsError, load_tables


@pytest.fixture
def small(data_dir):
    return os.path.join(data_dir, "odd")


def test_ingest_accounts_for_every_key_and_is_repeatable(spark, small, tmp_path):
    out = str(tmp_path / "conformed")
    first = {r["table_name"]: r for r in ingest.ingest_conformed_tables(spark, small, out).collect()}
    t = load_tables(spark, small)
    assert first["touchpoints"]["rows_written"] + first["touchpoints"]["rows_quarantined"] == \
        t.touchpoints.select("touchpoint_id").distinct().count()
    assert first["contacts"]["rows_written"] + first["contacts"]["rows_quarantined"] == t.contacts.count()
    assert first["campaigns"]["rows_quarantined"] == 0 and first["accounts"]["rows_quarantined"] == 0
    again = {r["table_name"]: r for r in ingest.ingest_conformed_tables(spark, small, out).collect()}
    assert again == first
    assert spark.read.parquet(f"{out}/conformed/touchpoints").count() == first["touchpoints"]["rows_written"]


def test_missing_required_column_fails_before_writing(spark, small, tmp_path):
    src = tmp_path / "src"
    t = load_tables(spark, small)
    for name in ("campaigns", "accounts", "opportunities", "touchpoints", "deal_updates"):
        getattr(t, name).write.parquet(str(src / f"{name}.parquet"))
    t.contacts.drop("mql_date").write.parquet(str(src / "contacts.parquet"))
    out = tmp_path / "out"
    with pytest.raises(MissingColumnsError):
        ingest.ingest_conformed_tables(spark, str(src), str(out))
    assert not out.exists()


def test_extracts_write_query_rows_and_profile_reads_them(spark, small, tmp_path):
    folder = str(tmp_path / "extracts")
    report = {r["extract"]: r for r in extracts.export_extracts(load_tables(spark, small), folder).collect()}
    assert set(report) == set(extracts.EXTRACT_NAMES) and {r["status"] for r in report.values()} == {"ok"}
    assert report["funnel_summary"]["rows"] == jobs.funnel_summary(spark, small).count()
    assert report["segment_performance"]["rows"] == jobs.segment_performance(spark, small).count()
    profile = {(r["extract"], r["column_name"]): r for r in extracts.extract_profile(spark, folder).collect()}
    counts = profile[("funnel_summary", "count")]
    expected = jobs.funnel_summary(spark, small).agg(F.avg("count"), F.max("count")).first()
    assert counts["n_rows"] == report["funnel_summary"]["rows"] and counts["n_cols"] == 5
    assert counts["mean"] == round(expected[0]) and counts["max"] == expected[1]
    assert ("funnel_summary", "stage") not in profile


def test_reports_write_every_section(spark, small, tmp_path):
    written = extracts.export_reports(load_tables(spark, small), str(tmp_path / "reports")).collect()
    assert {(r["report"], r["section"]) for r in written} == {
        ("daily", "funnel_snapshot"), ("daily", "mql_7d_avg"), ("daily", "total_revenue"),
        ("weekly", "velocity_trend"), ("weekly", "top_campaigns"), ("weekly", "bottlenecks"),
        ("monthly", "exec_summary"), ("monthly", "revenue"), ("monthly", "by_channel")}
    assert os.path.exists(tmp_path / "reports" / "report_daily_refresh")


def test_deal_merge_matches_replay_and_is_idempotent(spark, tmp_path):
    base = opportunities(spark, [
        {"opportunity_id": 1, "primary_contact_id": 1, "amount": 10.0, "stage": "Proposal", "closed_won": False},
        {"opportunity_id": 2, "primary_contact_id": 2, "amount": 20.0, "stage": "Proposal", "closed_won": False},
        {"opportunity_id": 3, "primary_contact_id": 3, "amount": 30.0, "stage": "Proposal", "closed_won": False}])
    from funnelspark.sources import schemas
    t0 = dt.datetime(2024, 5, 1)
    rows = [
        (1, 1, "Negotiation", None, None, None, False, t0),
        (2, 1, None, 15.0, None, None, False, t0 + dt.timedelta(days=1)),
        (3, 1, "Closed_Won", None, 0.9, None, False, t0 + dt.timedelta(days=2)),
        (3, 1, "Closed_Won", None, 0.9, None, False, t0 + dt.timedelta(days=2)),  # delivered twice
        (4, 2, None, 99.0, None, None, False, t0 + dt.timedelta(days=1)),
        (5, 2, None, 55.0, None, None, False, t0 + dt.timedelta(days=1)),  # same time: higher id wins
        (6, 3, None, None, None, None, True, t0),
        (7, 42, "Closed_Won", None, None, None, False, t0),  # unknown deal
    ]
    feed = spark.createDataFrame(rows, schemas.DEAL_UPDATES)
    def state(name, parts):
        for part in parts:
            merged, unknown = deals.merge_deal_updates(spark, str(tmp_path / name), part, base)
        return ({r["opportunity_id"]: r.asDict() for r in merged.collect()},
                sorted(r["update_id"] for r in unknown.collect()))

    merged, unknown = state("whole", [feed])
    assert set(merged) == {1, 2} and unknown == [7]
    assert (merged[1]["stage"], merged[1]["amount"], merged[1]["win_probability"], merged[1]["closed_won"]) == \
        ("Closed_Won", 15.0, 0.9, True)
    assert merged[2]["amount"] == 55.0 and merged[2]["last_updated_at"] == t0 + dt.timedelta(days=1)
    newest_first = [feed.where("update_id > 2"), feed.where("update_id <= 2"), feed.orderBy(F.rand(7))]
    assert state("parts", newest_first) == (merged, unknown)
    (tmp_path / "whole" / "deals" / "part-000000002").mkdir()  # a merge that broke off
    assert state("whole", [feed]) == (merged, unknown)
    deals.merge_deal_updates(spark, str(tmp_path / "whole"), feed.where("update_id = 5"))
    written = spark.read.parquet(str(tmp_path / "whole" / "deals" / "part-000000004"))
    assert [r["opportunity_id"] for r in written.collect()] == [2]  # deals without edits are not written again


def _write_feed(spark, rows, feed):
    touchpoints(spark, rows).coalesce(1).write.mode("append").parquet(feed)


def test_csv_rows_with_line_breaks_count_once(spark, tmp_path):
    df = spark.createDataFrame([("first\nsecond", 1), ("plain", 2)], "name string, n int")
    assert write_csv(df, str(tmp_path / "csv")) == 2
