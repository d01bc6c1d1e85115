"""Further attribution, lead and deal analyses against plain Python versions over whole small tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import builders
from funnelspark import jobs
from funnelspark.functions import text
from funnelspark.operators import deal_walk
from funnelspark.sources import deals as deal_feed, schemas
from funnelspark.sources.tables import load_tables

MODELS = ("first_touch", "last_touch", "linear", "time_decay", "position_based")


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, base):
    t = load_tables(spark, base)
    touches = t.touchpoints.withColumn("channel", text.channel("channel")).toPandas()
    touches = touches.sort_values("ingested_at").drop_duplicates("touchpoint_id")
    touches["day"] = touches.touchpoint_timestamp.dt.date
    return {"touches": touches.sort_values(["touchpoint_timestamp", "touchpoint_id"]),
            **{n: getattr(t, n).toPandas() for n in ("contacts", "opportunities", "accounts", "deal_updates", "campaigns")}}


def won(tables):
    anchors = tables["contacts"].dropna(subset=["opportunity_date"]).set_index("contact_id").opportunity_date
    rows = tables["opportunities"].query("closed_won")
    return [(d.opportunity_id, d.account_id, d.primary_contact_id, 0.0 if pd.isna(d.amount) else d.amount,
             anchors[d.primary_contact_id]) for d in rows.itertuples() if d.primary_contact_id in anchors.index]


def same(got, expected):
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-6), key


def test_account_attribution(spark, base, tables):
    journeys = {c: list(zip(g.day, g.channel)) for c, g in tables["touches"].groupby("contact_id")}
    members = tables["contacts"].groupby("account_id").contact_id.agg(set)
    revenue, own, deals, people = defaultdict(float), defaultdict(float), defaultdict(set), defaultdict(set)
    for deal, account, primary, amount, day in won(tables):
        path = [(c, ch, 2 ** (-(day - d).days / 7)) for c in members.get(account, set()) | {primary}
                for d, ch in journeys.get(c, []) if d <= day]
        for contact, channel, w in path:
            credit = amount * w / sum(p[2] for p in path)
            revenue[channel] += credit
            own[channel] += credit * (contact == primary)
            deals[channel].add(deal)
            people[channel].add(contact)
    got = {r[0]: tuple(r[1:]) for r in jobs.account_attribution(spark, base).collect()}
    same(got, {c: (v, len(deals[c]), len(people[c]), own[c] / v if v else None) for c, v in revenue.items()})


def test_refresh(spark, base, tables):
    t = load_tables(spark, base)
    times = {"before": dt.datetime(2025, 12, 1), "after": dt.datetime(2026, 1, 1)}
    anchors = tables["contacts"].dropna(subset=["opportunity_date"]).set_index("contact_id").opportunity_date
    credit = {}
    for name, when in times.items():
        merged, _ = deal_feed.apply_deal_updates(t.opportunities, t.deal_updates.where(f"updated_at < '{when}'"))
        known = tables["touches"][tables["touches"].ingested_at < when]
        journeys = {c: list(zip(g.day, g.channel)) for c, g in known.groupby("contact_id")}
        credit[name] = defaultdict(float)
        for d in deal_feed.current_deals(merged).where("closed_won").toPandas().itertuples():
            if d.close_date < when.date() and d.primary_contact_id in anchors.index:
                path = [(ch, 2 ** (-max((anchors[d.primary_contact_id] - day).days, 0) / 7))
                        for day, ch in journeys.get(d.primary_contact_id, [])]
                for channel, w in path:
                    credit[name][d.opportunity_id, channel] += (0 if pd.isna(d.amount) else d.amount) * w / sum(
                        p[1] for p in path)
    old = {deal for deal, _ in credit["before"]}
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for i, name in enumerate(times):
        for (deal, channel), value in credit[name].items():
            expected[channel][i] += value
            expected[channel][2] += value * (i == 1 and deal not in old)
    got = {r[0]: r[1:] for r in jobs.attribution_refresh(spark, base).collect()}
    assert got.keys() == expected.keys()
    for channel, (before, after, new) in expected.items():
        assert got[channel] == pytest.approx((before, after, new, after - before - new), abs=0.011)


def test_attribution_extract_adds_up(spark, base, tables, tmp_path):
    got = jobs.attribution_filter_extract(spark, base, str(tmp_path / "out")).toPandas()
    assert not got.duplicated(["day", "channel", "campaign_type"]).any()
    assert len(spark.read.option("header", True).csv(str(tmp_path / "out" / "csv")).collect()) == len(got)
    for model in MODELS:
        own = {r["channel"]: r["attributed_revenue"] for r in getattr(jobs, model)(spark, base).collect()}
        sums = got.groupby("channel")[model].sum()
        same({c: v for c, v in sums.items() if v}, {c: v for c, v in own.items() if v})
    same(got.groupby("channel").spend.sum().to_dict(), tables["touches"].fillna({"cost": 0}).groupby("channel").cost.sum().to_dict())


def test_merge_duplicate_leads(spark, base, tables, tmp_path):
    got = jobs.merge_duplicate_leads(spark, base, str(tmp_path / "merged")).toPandas().set_index("contact_id")
    c, o, t = tables["contacts"].copy(), tables["opportunities"], tables["touches"]
    c["person"] = c.email.str.strip().str.lower().where(lambda e: e.fillna("") != "", c.contact_id.astype(str))
    c = c.sort_values(["created_date", "contact_id"])
    survivor = c.groupby("person").contact_id.transform("first")
    ids = dict(zip(c.contact_id, survivor))
    assert got.entries.to_dict() == Counter(survivor)
    assert got.touches.to_dict() == {i: Counter(t.contact_id.map(ids)).get(i, 0) for i in ids.values()}
    assert got.deals.to_dict() == {i: Counter(o.primary_contact_id.map(ids)).get(i, 0) for i in ids.values()}
    sources = c.groupby(survivor).lead_source.first()  # pandas skips nulls
    assert got.lead_source.fillna("").to_dict() == sources.fillna("").to_dict()
    assert got.won_revenue.sum() == o[o.closed_won & o.primary_contact_id.isin(ids)].amount.sum()
    assert spark.read.parquet(str(tmp_path / "merged" / "touchpoints")).count() == len(t)


def test_monthly_deal_walk(spark, base, tables):
    t = load_tables(spark, base)
    merged, _ = deal_feed.apply_deal_updates(t.opportunities, t.deal_updates)
    first_amount = tables["opportunities"].set_index("opportunity_id").amount.fillna(0.0)
    edits = defaultdict(list)
    for u in tables["deal_updates"].dropna(subset=["amount"]).sort_values(["updated_at", "update_id"]).itertuples():
        edits[u.opportunity_id].append((u.updated_at.strftime("%Y-%m"), u.amount))

    def value(deal, month):
        return next((a for m, a in reversed(edits[deal]) if m <= month), first_amount[deal])

    months = [str(m) for m in pd.period_range(tables["opportunities"].created_date.min(), "2025-12", freq="M")]
    rows = {m: dict.fromkeys(("added", "repriced", "won", "lost", "closing"), 0.0) for m in months}
    for d in deal_feed.current_deals(merged).toPandas().itertuples():
        enters, closed = d.created_date.strftime("%Y-%m"), d.stage in ("Closed_Won", "Closed_Lost")
        leaves = max(enters, d.close_date.strftime("%Y-%m")) if closed else "9999-12"
        for before, m in zip([None, *months], months):
            if m == enters:
                rows[m]["added"] += value(d.opportunity_id, m)
            if enters < m <= leaves:
                rows[m]["repriced"] += value(d.opportunity_id, m) - value(d.opportunity_id, before)
            if m == leaves:
                rows[m]["won" if d.stage == "Closed_Won" else "lost"] += value(d.opportunity_id, m)
            if enters <= m < leaves:
                rows[m]["closing"] += value(d.opportunity_id, m)
    got = jobs.monthly_deal_walk(spark, base).toPandas().sort_values("month").set_index("month")
    assert got.drop(columns="opening").to_dict("index") == rows
    assert got.opening.tolist() == [0.0, *got.closing.tolist()[:-1]]


def test_deal_walk_begins_with_the_first_deal_left(spark):
    created = {1: dt.date(2025, 8, 3), 2: dt.date(2025, 10, 9)}
    deals = builders.opportunities(spark, [{"opportunity_id": i, "primary_contact_id": i, "amount": 10.0 * i, "stage": "Proposal",
                                            "closed_won": False, "created_date": day} for i, day in created.items()])
    deleted = spark.createDataFrame([(1, 1, None, None, None, None, True, dt.datetime(2025, 11, 1))],
                                    schemas.DEAL_UPDATES)
    walk = deal_walk.monthly_deal_walk(deals, deleted, dt.date(2025, 12, 1)).orderBy("month").collect()
    assert [(r["month"], r["opening"], r["added"], r["closing"]) for r in walk] == [
        ("2025-10", 0.0, 20.0, 20.0), ("2025-11", 20.0, 0.0, 20.0), ("2025-12", 20.0, 0.0, 20.0)]
