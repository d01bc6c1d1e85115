"""Multi-section runs: every section's rows come back exactly from the long (section, row_key, metric, value) form."""

import math
import os

import pytest
from pyspark.sql import types as T

from funnelspark import settings
from funnelspark.operators import reports
from funnelspark.plans import runs
from funnelspark.sources.tables import load_tables

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
           T.BooleanType)


def expected_long(section, df, keys):
    """Unpivot a section row by row in Python: numeric columns only, NULL keys written as 'null'."""
    metrics = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, NUMERIC)]
    out = []
    for row in df.collect():
        key = "|".join("null" if row[k] is None else str(row[k]) for k in keys)
        for m in metrics:
            v = row[m]
            out.append((section, key, m, None if v is None else float(v)))
    return out


def normalise(rows):
    return sorted(((s, k, m, None if v is None else round(v, 9)) for s, k, m, v in rows),
                  key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or 0.0))


def check(long_df, sections):
    want = []
    for name, (df, keys) in sections.items():
        want += expected_long(name, df, list(keys))
    got = [tuple(r) for r in long_df.collect()]
    assert long_df.columns == ["section", "row_key", "metric", "value"]
    assert normalise(got) == normalise(want)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"))


def test_funnel_run(tables):
    c, o = tables.contacts, tables.opportunities
    from funnelspark.operators import funnel

    check(runs.funnel_run(c, o), {
        "waterfall": (funnel.funnel_waterfall(c), []),
        "durations": (funnel.stage_duration_tiles(c), ["stage_name"]),
        "monthly": (funnel.monthly_funnel(c), ["month"]),
        "by_source": (funnel.conversion_by_source(c, o), ["lead_source"])})


def test_cohort_run(tables):
    from funnelspark.operators import cohorts

    c, o, t = tables.contacts, tables.opportunities, tables.touchpoints
    check(runs.cohort_run(c, o, t), {
        "acquisition": (cohorts.acquisition_cohorts(c), ["cohort_month"]),
        "channel": (cohorts.channel_cohorts(c, o, t), ["channel"])})


def test_velocity_run(tables):
    from funnelspark.operators import funnel, velocity

    a, c, o, t = tables.accounts, tables.contacts, tables.opportunities, tables.touchpoints
    check(runs.velocity_run(a, c, o, t), {
        "lvr": (velocity.lead_velocity_rate(c), ["month"]),
        "deal_velocity": (velocity.deal_velocity(o, a), ["company_size", "industry", "product_line"]),
        "durations": (funnel.stage_duration_percentiles(c), ["stage_name"]),
        "time_to_revenue": (velocity.time_to_revenue(c, t), []),
        "marketing": (velocity.marketing_sourced_deals(o, t), ["type"])})


def test_revenue_run(tables):
    from funnelspark.operators import revenue

    c, o, t = tables.contacts, tables.opportunities, tables.touchpoints
    check(runs.revenue_run(c, o, t, tables.campaigns), {
        "channel": (revenue.channel_revenue(c, o, t), ["channel"]),
        "campaign": (revenue.campaign_revenue(c, o, t, tables.campaigns), ["campaign_id"]),
        "content": (revenue.content_revenue(c, o, t), ["content_asset"])})


def test_dashboard_data(tables):
    from funnelspark.operators import attribution, revenue

    everything = [getattr(tables, n) for n in ("accounts", "contacts", "opportunities", "touchpoints", "campaigns")]
    check(runs.dashboard_data(*everything), runs.dashboard_frames(*everything))
    _, c, o, t, _ = everything
    shown = [r for r in runs.dashboard_data(*everything).collect() if r["section"].startswith("attribution.")]
    apart = {"attribution.matrix": (attribution.channel_comparison(c, o, t), ["channel"]),
             "attribution.roas": (revenue.channel_model_roas(c, o, t), ["channel", "model"]),
             "attribution.agreement": (attribution.model_agreement(c, o, t), [])}
    assert {tuple(r)[:3]: r["value"] for r in shown} == {
        row[:3]: row[3] if row[3] is None else pytest.approx(row[3])
        for name, (df, keys) in apart.items() for row in expected_long(name, df, keys)}


def test_reports_long_form(spark, tables):
    c, o, t = tables.contacts, tables.opportunities, tables.touchpoints
    for sections in (reports.daily_report(c, o, settings.DEFAULT_AS_OF),
                     reports.weekly_report(c, o, t, tables.campaigns, settings.DEFAULT_AS_OF),
                     reports.monthly_report(c, o, t)):
        from funnelspark.plans.longform import sections_to_long

        check(sections_to_long(sections), sections)


def test_text_only_columns_and_null_keys(spark):
    # Made-up section with a NULL key, a NULL value and a text column that the long form leaves out.
    df = spark.createDataFrame([("a", "x", 1, None), (None, "y", 2, 3.5)], "k string, label string, n int, v double")
    from funnelspark.plans.longform import to_long

    rows = sorted(tuple(r) for r in to_long(df, "s", ["k"]).collect())
    assert rows == sorted([("s", "a", "n", 1.0), ("s", "a", "v", None), ("s", "null", "n", 2.0),
                           ("s", "null", "v", 3.5)])
    assert math.isclose(sum(r[3] or 0 for r in rows), 6.5)
