"""Hand-checked attribution cases: worked examples, post-conversion touches, ties, copies and skew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import contacts, journey, opportunities, touchpoints, ts
from funnelspark.sources.tables import load_tables
from funnelspark.operators import attribution, prepare, revenue

D = dt.date


def credit(df):
    return {r["channel"]: r["attributed_revenue"] for r in df.collect()}


@pytest.fixture
def three_touches(spark):
    """Touches 28, 21 and 7 days before conversion, so decay weighs them 1/16, 1/8 and 1/2: 1, 2 and 8 elevenths."""
    return journey(spark, [("Organic_Search", ts(3, 4)), ("Webinar", ts(3, 11)), ("Partner", ts(3, 25))],
                   4400.0, D(2024, 4, 1))


def test_single_touch_models(three_touches):
    assert credit(attribution.first_touch(*three_touches)) == {"Organic_Search": 4400.0}
    assert credit(attribution.last_touch(*three_touches)) == {"Partner": 4400.0}


def test_linear_and_position(three_touches):
    third = 4400 / 3
    assert credit(attribution.linear(*three_touches)) == pytest.approx(
        {"Organic_Search": third, "Webinar": third, "Partner": third}, abs=0.01)
    assert credit(attribution.position_based(*three_touches)) == pytest.approx(
        {"Organic_Search": 1760.0, "Webinar": 880.0, "Partner": 1760.0})


def test_time_decay(spark, three_touches):
    assert credit(attribution.time_decay(*three_touches)) == pytest.approx(
        {"Organic_Search": 400.0, "Webinar": 800.0, "Partner": 3200.0})
    # Channels outside the vocabulary fall together as 'Unknown', so the weights are read from the touches' days.
    unknown = journey(spark, [("x", ts(2, 6)), ("y", ts(2, 13)), ("z", ts(2, 20))], 700.0, D(2024, 2, 20))
    cells = attribution.channel_journeys(*unknown).orderBy("day").collect()
    assert [700 * r["w_decay"] for r in cells] == pytest.approx([100.0, 200.0, 400.0])


def test_short_journeys(spark):
    one = journey(spark, [("Partner", ts(5, 3))], 1250.0, D(2024, 6, 2))
    for model in (attribution.last_touch, attribution.linear, attribution.position_based, attribution.time_decay):
        assert credit(model(*one)) == {"Partner": 1250.0}
    two = journey(spark, [("Outbound_Sales", ts(5, 3)), ("Direct", ts(5, 30))], 500.0, D(2024, 6, 2))
    assert credit(attribution.position_based(*two)) == {"Outbound_Sales": 250.0, "Direct": 250.0}


def test_touches_after_conversion(spark):
    c, o, t = journey(spark, [("Email", ts(1, 1)), ("Webinar", ts(1, 8)), ("Events", ts(1, 15))],
                      700.0, D(2024, 1, 8))
    clamp = credit(attribution.time_decay(c, o, t))
    assert clamp == pytest.approx({"Email": 140.0, "Webinar": 280.0, "Events": 280.0})
    pre = {r["channel"]: r["attributed_revenue"] for r in attribution.time_decay_pre_conversion(c, o, t).collect()}
    assert pre == {"Email": 233.0, "Webinar": 467.0}
    signed = {r["channel"]: r["time_decay"] for r in attribution.rule_model_comparison(c, o, t).collect()}
    assert signed == {"Email": 100.0, "Webinar": 200.0, "Events": 400.0}


def test_same_timestamp_ties_break_on_id(spark):
    c, o, t = journey(spark, [("Email", ts(1, 1)), ("Webinar", ts(1, 1)), ("Events", ts(1, 1))],
                      1000.0, D(2024, 2, 1))
    assert credit(attribution.first_touch(c, o, t)) == {"Email": 1000.0}
    assert credit(attribution.last_touch(c, o, t)) == {"Events": 1000.0}
    assert credit(attribution.position_based(c, o, t)) == pytest.approx(
        {"Email": 400.0, "Webinar": 200.0, "Events": 400.0})


def test_copies_count_once_and_channel_text_is_normalised(spark):
    c, o, _ = journey(spark, [("Email", ts(1, 1))], 900.0, D(2024, 2, 1))
    t = touchpoints(spark, [
        {"touchpoint_id": 1, "contact_id": 1, "channel": "email ", "touchpoint_timestamp": ts(1, 1)},
        {"touchpoint_id": 1, "contact_id": 1, "channel": "email ", "touchpoint_timestamp": ts(1, 1),
         "ingested_at": dt.datetime(2024, 7, 1)},  # a re-delivered copy
        {"touchpoint_id": 2, "contact_id": 1, "channel": "Paid Search", "touchpoint_timestamp": ts(1, 2)},
        {"touchpoint_id": 3, "contact_id": 1, "channel": "carrier pigeon", "touchpoint_timestamp": ts(1, 3)},
    ])
    assert credit(attribution.linear(c, o, t)) == pytest.approx(
        {"Email": 300.0, "Paid_Search": 300.0, "Unknown": 300.0})


def test_two_won_deals_of_one_contact_keep_all_revenue(spark):
    c = contacts(spark, [{"contact_id": 1, "opportunity_date": D(2024, 2, 1), "lead_status": "Closed_Won"}])
    o = opportunities(spark, [{"opportunity_id": 10, "primary_contact_id": 1, "amount": 100.0},
                              {"opportunity_id": 11, "primary_contact_id": 1, "amount": 300.0}])
    t = touchpoints(spark, [{"touchpoint_id": i, "contact_id": 1, "channel": ch, "touchpoint_timestamp": ts(1, i)}
                            for i, ch in enumerate(["Email", "Direct", "Webinar"], start=1)])
    models = attribution.rule_based_models(c, o, t)
    totals = {r["model"]: r["total"] for r in models.groupBy("model").agg(F.sum("attributed_revenue").alias("total")).collect()}
    assert totals == pytest.approx({m: 400.0 for m in attribution.RULE_WEIGHTS})


def test_null_amount_counts_as_zero_and_untouched_deals_get_nothing(spark):
    c = contacts(spark, [{"contact_id": 1, "opportunity_date": D(2024, 2, 1)},
                         {"contact_id": 2, "opportunity_date": D(2024, 2, 1)}])
    o = opportunities(spark, [{"opportunity_id": 10, "primary_contact_id": 1, "amount": None},
                              {"opportunity_id": 11, "primary_contact_id": 2, "amount": 500.0}])
    t = touchpoints(spark, [{"touchpoint_id": 1, "contact_id": 1, "channel": "Email", "touchpoint_timestamp": ts(1, 1)}])
    rows = attribution.first_touch(c, o, t).collect()
    assert [(r["channel"], r["attributed_revenue"], r["conversions"]) for r in rows] == [("Email", 0.0, 1)]


def test_content_touches_share_the_whole_deal(spark):
    c, o, _ = journey(spark, [("Email", ts(1, 1))], 100.0, D(2024, 2, 1))
    t = touchpoints(spark, [
        {"touchpoint_id": 1, "contact_id": 1, "channel": "Email", "touchpoint_timestamp": ts(1, 1)},
        {"touchpoint_id": 2, "contact_id": 1, "channel": "Email", "touchpoint_timestamp": ts(1, 5),
         "content_asset": "guide"},
        {"touchpoint_id": 3, "contact_id": 1, "channel": "Email", "touchpoint_timestamp": ts(1, 9)}])
    rows = revenue.content_revenue(c, o, t).collect()
    assert [(r["content_asset"], r["attributed_revenue"]) for r in rows] == [("guide", 100.0)]


def test_long_journey_positions_span_slices(spark):
    """A journey far longer than the rest is numbered across several range slices, contiguously."""
    n = 3000
    c, o, _ = journey(spark, [("Email", ts(1, 1))], 1000.0, D(2025, 1, 1))
    rows = [{"touchpoint_id": i, "contact_id": 1, "channel": "Email",
             "touchpoint_timestamp": dt.datetime(2024, 1, 1) + dt.timedelta(minutes=7 * i)} for i in range(n)]
    rows += [{"touchpoint_id": 10_000 + i, "contact_id": 2, "channel": "Direct",
              "touchpoint_timestamp": ts(1, 1 + i)} for i in range(3)]
    t = touchpoints(spark, rows)
    wj = prepare.won_journeys(c, o, t)
    got = wj.select("rn", "n", "touchpoint_id").collect()
    assert len(got) == n
    assert sorted(r["rn"] for r in got) == list(range(1, n + 1))
    assert all(r["rn"] == r["touchpoint_id"] + 1 and r["n"] == n for r in got)


def test_positions_hold_over_many_partitions(spark, data_dir):
    """Positions equal a plain row number when the touches span several partitions that are not merged."""
    t = load_tables(spark, f"{data_dir}/sf0.01")
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prepare.won_journeys(t.contacts, t.opportunities, t.touchpoints).select(
            "opportunity_id", "touchpoint_id", "touchpoint_timestamp", "rn", "n").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    wins = {r[0] for r in prepare.won_deals(t.contacts, t.opportunities).select("contact_id").collect()}
    touches = t.touchpoints.select("contact_id", "touchpoint_id").distinct().collect()
    deals = prepare.won_deals(t.contacts, t.opportunities).count()
    assert len(got) >= len([x for x in touches if x[0] in wins]) and deals
    journeys = {}
    for r in got:
        journeys.setdefault(r["opportunity_id"], []).append(r)
    for rows in journeys.values():
        rows.sort(key=lambda r: (r["touchpoint_timestamp"], r["touchpoint_id"]))
        assert [(r["rn"], r["n"]) for r in rows] == [(i, len(rows)) for i in range(1, len(rows) + 1)]
