import datetime as dt

from funnelspark.operators import revenue


def test_budget_pacing(spark):
    day = dt.date(2026, 1, 11)
    campaigns = spark.createDataFrame([
        (1, "half", 100.0, dt.date(2026, 1, 1), dt.date(2026, 1, 21)), (2, "past", 100.0, dt.date(2025, 1, 1), day),
        (3, "no end", 10.0, dt.date(2026, 1, 1), None), (4, "later", 5.0, dt.date(2026, 2, 1), dt.date(2026, 3, 1)),
        (5, "no budget", None, dt.date(2026, 1, 1), dt.date(2026, 1, 21))],
        "campaign_id long, campaign_name string, budget double, start_date date, end_date date")
    noon, late = dt.datetime(2026, 1, 11, 12), dt.datetime(2026, 1, 12)
    touches = spark.createDataFrame([
        (1, 1, 52.0, noon, noon, "Email"), (1, 1, 52.0, noon, late, "Email"), (2, 1, 500.0, late, late, "Email"),
        (3, 2, None, noon, noon, "Email"), (4, 3, 11.0, noon, noon, "Email"), (5, 4, 1.0, noon, noon, "Email")],
        "touchpoint_id long, campaign_id long, cost double, touchpoint_timestamp timestamp_ntz, "
        "ingested_at timestamp_ntz, channel string")
    got = {r[0]: tuple(r[3:]) for r in revenue.campaign_budget_pacing(campaigns, touches, day).collect()}
    assert got == {1: (52.0, 0.52, 50.0, 10, "on_track"), 2: (0.0, 0.0, 100.0, 0, "under"),
                   3: (11.0, 1.1, None, None, "over"), 4: (1.0, 0.2, 0.0, 49, "over"),
                   5: (0.0, None, None, 10, "unknown")}
