"""Shapley credit and campaign overlap against plain Python versions over whole small tables."""

import datetime as dt
import os
from itertools import permutations

import pandas as pd
import pytest

import builders
from funnelspark import jobs
from funnelspark.functions import text
from funnelspark.operators import overlap, prepare, shapley
from funnelspark.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_values_are_means_over_all_orders(spark):
    # Made-up leads: the channels each one met, and whether it was won.
    leads = [("Email", 1), ("Email", 0), ("Email Direct", 1), ("Direct", 0), ("Webinar Email", 1), ("Webinar", 0),
             ("Webinar Direct Email", 0), ("Direct Webinar", 1)]
    leads = [(set(met.split()), won) for met, won in leads]

    def worth(channels):
        own = [won for met, won in leads if met <= set(channels)]
        return sum(own) / len(own) if own else 0

    orders = list(permutations(["Direct", "Email", "Webinar"]))
    expected = {c: sum(worth(o[:o.index(c) + 1]) - worth(o[:o.index(c)]) for o in orders) / len(orders) for c in orders[0]}
    day = dt.date(2024, 2, 1)
    contacts = builders.contacts(spark, [{"contact_id": i, "opportunity_date": day} for i in range(len(leads))])
    deals = builders.opportunities(spark, [{"opportunity_id": i, "primary_contact_id": i, "amount": 100.0}
                                           for i, (_, won) in enumerate(leads) if won])
    touches = [{"contact_id": i, "channel": c.lower(), "touchpoint_timestamp": builders.ts(1, 1)}
               for i, (met, _) in enumerate(leads) for c in met for _ in range(2)]
    touches = builders.touchpoints(spark, [{"touchpoint_id": i, **t} for i, t in enumerate(touches)])
    got = {r[0]: (r[1], r[2]) for r in shapley.shapley_attribution(contacts, deals, touches).collect()}
    assert got == {c: (pytest.approx(v), pytest.approx(v / 0.5 * 400)) for c, v in expected.items()}
    assert shapley.shapley_attribution(contacts, deals.limit(0), touches).count() == 0


def test_shares_add_up(spark, data_dir, tables):
    got = jobs.shapley_attribution(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    deals = prepare.won_deals(tables.contacts, tables.opportunities).toPandas()
    touched = set(tables.touchpoints.toPandas().contact_id)
    deals = deals[deals.contact_id.isin(touched)]
    assert got.attributed_revenue.sum() == pytest.approx(deals.amount.sum())
    assert got.shapley_value.sum() == pytest.approx(deals.contact_id.nunique() / len(touched))
    assert set(got.channel) == {r[0] for r in tables.touchpoints.select(text.channel("channel")).distinct().collect()}


def test_campaign_overlap(spark, data_dir, tables):
    end_of_time = dt.date.max
    status = tables.contacts.toPandas().set_index("contact_id")
    touches = tables.touchpoints.toPandas().dropna(subset=["campaign_id"])
    days = touches.groupby(["contact_id", "campaign_id"]).touchpoint_timestamp.agg(lambda x: {t.date() for t in x}).to_dict()
    stays = []
    for r in prepare.stage_history(tables.contacts).collect():
        contact, end = status.loc[r["contact_id"]], r["exited_date"]
        moved = r["exit_reason"] == "Converted"
        if r["stage_name"] == "Opportunity":
            end = None if pd.isna(contact.closed_date) else contact.closed_date
            moved = moved or contact.lead_status.strip().lower() == "closed_won"
        stays.append((r["contact_id"], r["stage_name"], r["entered_date"], end or end_of_time, moved))
    expected = {}
    for c in tables.campaigns.toPandas().itertuples():
        until = end_of_time if pd.isna(c.end_date) else c.end_date
        for contact, stage, entered, end, moved in stays:
            first, last = max(entered, c.start_date), min(end, until)
            if first <= last and entered <= end and c.start_date <= until:
                reached = any(first <= d <= last for d in days.get((contact, c.campaign_id), ()))
                row = expected.setdefault((c.campaign_id, stage), [0, 0, 0, 0])
                for k, counts in enumerate((True, reached, reached and moved, moved and not reached)):
                    row[k] += counts
    df = jobs.campaign_overlap(spark, os.path.join(data_dir, "sf0.001"))
    assert {tuple(r)[:2]: list(r)[2:] for r in df.collect()} == expected
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert overlap.campaign_overlap(tables.campaigns, tables.contacts.limit(0), tables.touchpoints).count() == 0
