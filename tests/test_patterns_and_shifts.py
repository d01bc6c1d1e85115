"""Journey patterns, score backtest, change points and the nightly run against plain Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import builders
from funnelspark import jobs
from funnelspark.functions import text
from funnelspark.functions.ranking import numbered
from funnelspark.operators import change_points, journeys
from funnelspark.sources.deals import apply_deal_updates, current_deals
from funnelspark.sources.tables import load_tables


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def expected_patterns(contacts, opportunities, touchpoints, min_percent):
    touches = touchpoints.withColumn("channel", text.channel("channel")).dropDuplicates(["touchpoint_id"]).collect()
    reached = {r.contact_id for r in contacts.where("opportunity_date is not null").collect()}
    won = {r.primary_contact_id for r in opportunities.where("closed_won").collect()} & reached
    journeys_of = defaultdict(list)
    for t in sorted(touches, key=lambda t: (t.touchpoint_timestamp, t.touchpoint_id)):
        journeys_of[t.contact_id].append(t.channel)
    counts, wins = Counter(), Counter()
    for contact, channels in journeys_of.items():
        path = [c for c, _ in groupby(channels)]
        held = {tuple(path[a:b]) for a in range(len(path)) for b in range(a + 2, len(path) + 1)}
        counts.update(held)
        wins.update(held if contact in won else ())
    share = len(won & journeys_of.keys()) / max(len(journeys_of), 1)
    return {" > ".join(p): (n, wins[p], pytest.approx(wins[p] / n), pytest.approx(wins[p] / n / share) if share else None)
            for p, n in counts.items() if n * 100 >= min_percent * len(journeys_of)}


@pytest.mark.parametrize("min_percent", [1, 4])
def test_journey_patterns(spark, base, tmp_path, min_percent):
    t = load_tables(spark, base)
    got = journeys.journey_patterns(t.contacts, t.opportunities, t.touchpoints, str(tmp_path / "new"), min_percent)
    rows = got.collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected_patterns(t.contacts, t.opportunities, t.touchpoints, min_percent)
    assert len({r[0] for r in rows}) == len(rows)


def test_patterns_of_long_and_single_channel_paths(spark, tmp_path):
    channels = ["Email", "Direct", "Webinar", "Email", "Email", "Events", "Direct"]
    rows = [{"touchpoint_id": 100 * c + i, "contact_id": c, "channel": ch,
             "touchpoint_timestamp": builders.ts(1, 1 + i // 2, 8 + i % 2)}
            for c in (1, 2) for i, ch in enumerate(channels)]
    rows += [{"touchpoint_id": 900 + i, "contact_id": 3, "channel": "Email", "touchpoint_timestamp": builders.ts(1, 1 + i)}
             for i in range(3)]
    contacts, deals, _ = builders.journey(spark, [("Email", builders.ts(1, 1))], 10.0, dt.date(2024, 2, 1))
    touches = builders.touchpoints(spark, rows)
    got = journeys.journey_patterns(contacts, deals, touches, str(tmp_path / "a"), 50).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected_patterns(contacts, deals, touches, 50)
    assert "Email > Direct > Webinar > Email > Events > Direct" in {r.pattern for r in got}
    unwon = journeys.journey_patterns(contacts, deals.limit(0), touches, str(tmp_path / "b"), 50).collect()
    assert unwon and all(r.lift is None and r.won_paths == 0 for r in unwon)
    assert journeys.journey_patterns(contacts, deals, touches.limit(0), str(tmp_path / "c")).count() == 0


def test_numbered(spark, tmp_path):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("group"))
    got = numbered(rows.repartition(7), [F.col("group").desc(), F.col("id")], str(tmp_path / "new")).collect()
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == sorted(range(1000), key=lambda i: (-(i % 3), i))
    assert {r.position for r in got} == set(range(1000))


def weekly_counts(rng, levels, rhythm=(1.2, 1.3, 1.2, 1.1, 1.0, 0.6, 0.6)):
    return rng.poisson(np.array(levels) * np.resize(rhythm, len(levels)))


def test_planted_shifts_are_found_and_steady_or_growing_series_stay_silent():
    rng = np.random.default_rng(7)
    growth = np.linspace(1, 4, 730)
    for low, high in ((4, 10), (50, 70), (3000, 3300), (1e6, 1.02e6)):
        found = change_points.change_points(weekly_counts(rng, [low] * 300 + [high] * 200 + [low] * 230))
        assert [abs(at - day) <= 10 for (at, _), day in zip(found, (300, 500), strict=True)] == [True, True], found
    for level in (100, 1e4, 1e6):
        grown = change_points.change_points(weekly_counts(rng, growth * level * np.where(np.arange(730) < 400, 1, 1.5)))
        assert [abs(at - 400) <= 7 for at, _ in grown] == [True], grown
    quiet = [change_points.change_points(weekly_counts(rng, course)) for level in (0, 1, 5, 40, 5000, 1e6)
             for course in [[level] * 730, growth * level, growth ** 2 * level] * 10]
    assert sum(map(len, quiet)) <= 4
    assert change_points.change_points(np.zeros(0)) == change_points.change_points(np.ones(3)) == []


def test_metric_change_points(spark):
    # A made-up channel that falls silent half-way, beside one that goes on.
    start = dt.datetime(2024, 1, 1, 9)
    rows = [{"contact_id": 1, "channel": ch, "touchpoint_timestamp": start + dt.timedelta(day)}
            for day in range(200) for ch in ["Email"] * 5 + ["direct "] * 5 * (day < 100)]
    touches = builders.touchpoints(spark, [{"touchpoint_id": i, **r} for i, r in enumerate(rows)])
    got = change_points.metric_change_points(builders.contacts(spark, []), touches.union(touches)).collect()
    assert {(r.metric, r.part, r.changed_on, r.daily_before, r.daily_after, r.change_pct) for r in got} == {
        ("touches", "Direct", dt.date(2024, 4, 10), 5.0, 0.0, -100.0),
        ("touches", "all", dt.date(2024, 4, 10), 10.0, 5.0, -50.0)}
