"""Hand-checked funnel, velocity, cohort and executive cases."""

import datetime as dt

import pytest

from builders import contacts, opportunities, touchpoints, ts
from funnelspark.operators import cohorts, executive, funnel, prepare, velocity

D = dt.date


def test_tiles_and_exact_percentiles(spark):
    # Ten MQL stays of 1..10 days: the MQL date and the SQL date that ends each stay.
    rows = [{"contact_id": i, "mql_date": D(2024, 1, 1), "sql_date": D(2024, 1, 1 + i), "lead_status": "SQL"}
            for i in range(1, 11)]
    c = contacts(spark, rows)
    tiles = {r["stage_name"]: r for r in funnel.stage_duration_tiles(c).collect()}["MQL"]
    assert (tiles["median_approx"], tiles["p75_days"], tiles["p90_days"]) == (1, 7, 9)
    exact = {r["stage_name"]: r for r in funnel.stage_duration_percentiles(c).collect()}["MQL"]
    assert (exact["p50"], exact["p75"], exact["p90"]) == pytest.approx((5.5, 7.75, 9.1))
    approx = {r["stage_name"]: r for r in funnel.stage_duration_quantiles_approx(c).collect()}["MQL"]
    assert approx["n"] == 10 and 4 <= approx["p50"] <= 6


def test_stage_history_entry_raise_and_exits(spark):
    c = contacts(spark, [
        # SQL dated before MQL is raised to the MQL entry; recycled MQL with no close exits after 30 days.
        {"contact_id": 1, "mql_date": D(2024, 2, 1), "sql_date": D(2024, 1, 20), "lead_status": "SQL"},
        {"contact_id": 2, "mql_date": D(2024, 2, 1), "lead_status": " recycled"},
        {"contact_id": 3, "mql_date": D(2024, 2, 1), "sql_date": D(2024, 2, 5), "closed_date": D(2024, 3, 1),
         "lead_status": "Disqualified"},
    ])
    h = {(r["contact_id"], r["stage_name"]): r for r in prepare.stage_history(c).collect()}
    assert h[(1, "SQL")]["entered_date"] == D(2024, 2, 1)
    assert h[(1, "MQL")]["days_in_stage"] == 0 and h[(1, "MQL")]["exit_reason"] == "Converted"
    assert h[(2, "MQL")]["exited_date"] == D(2024, 3, 2) and h[(2, "MQL")]["exit_reason"] == "Recycled"
    assert h[(3, "SQL")]["exited_date"] == D(2024, 3, 1) and h[(3, "SQL")]["exit_reason"] == "Disqualified"
    assert h[(1, "SQL")]["exit_reason"] is None


def test_stage_exits_share(spark):
    rows = [{"contact_id": i, "mql_date": D(2024, 1, 5), "sql_date": D(2024, 1, 9)} for i in range(8)]
    rows += [{"contact_id": 100 + i, "mql_date": D(2024, 1, 5), "lead_status": "Recycled"} for i in range(2)]
    out = {r["stage_name"]: r for r in funnel.stage_exits(contacts(spark, rows)).collect()}["MQL"]
    assert (out["total_exits"], out["recycled"], out["recycled_pct"]) == (10, 2, 20.0)


def test_same_day_stages_are_not_successors(spark):
    c = contacts(spark, [{"contact_id": 1, "created_date": D(2024, 1, 1), "mql_date": D(2024, 1, 2),
                          "sql_date": D(2024, 1, 2), "lead_status": "SQL"}])
    pairs = {(r["from_stage"], r["to_stage"]) for r in velocity.stage_transitions(c).collect()}
    assert pairs == {("New_Lead", "MQL"), ("New_Lead", "SQL")}


def test_retention_uses_calendar_months(spark):
    c = contacts(spark, [{"contact_id": i, "mql_date": D(2024, 2, 10 + i)} for i in range(4)])
    t = touchpoints(spark, [{"touchpoint_id": 1, "contact_id": 0, "channel": "Email",
                             "touchpoint_timestamp": ts(3, 1)}])
    rows = cohorts.cohort_retention(c, t).collect()
    assert [(r["cohort_month"], r["m"], r["active"], r["retention"]) for r in rows] == [("2024-02", 1, 1, 0.25)]


def test_curves_count_from_month_end(spark):
    c = contacts(spark, [{"contact_id": 1, "mql_date": D(2024, 1, 31), "sql_date": D(2024, 3, 1)}])
    curve = {r["m"]: r["sql_by"] for r in cohorts.cohort_conversion_curves(c).collect()}
    assert curve[1] == 0 and curve[2] == 1


def test_lost_deals_are_closed_lost_only(spark):
    c = contacts(spark, [{"contact_id": 1}])
    o = opportunities(spark, [
        {"opportunity_id": 1, "primary_contact_id": 1, "amount": 10.0},
        {"opportunity_id": 2, "primary_contact_id": 1, "amount": 10.0, "stage": "Closed_Lost", "closed_won": False},
        {"opportunity_id": 3, "primary_contact_id": 1, "amount": 10.0, "stage": "Proposal", "closed_won": False}])
    row = executive.kpi_summary(c, o).first()
    assert (row["won_deals"], row["lost_deals"], row["total_revenue"]) == (1, 1, 10.0)


def test_growth_from_zero_is_null(spark):
    rows = [{"contact_id": i, "created_date": D(2024, 1, 5)} for i in range(3)]
    rows += [{"contact_id": 10 + i, "created_date": D(2024, 2, 5), "mql_date": D(2024, 2, 9)} for i in range(5)]
    m = {r["month"]: r for r in funnel.monthly_funnel(contacts(spark, rows)).collect()}
    assert m["2024-02"]["mqls"] == 5 and m["2024-02"]["mql_mom_pct"] is None


def test_flags_exclude_the_milestone_day(spark):
    c = contacts(spark, [{"contact_id": 1, "mql_date": D(2024, 1, 10)}])
    t = touchpoints(spark, [
        {"touchpoint_id": 1, "contact_id": 1, "channel": "Email", "touchpoint_timestamp": ts(1, 9)},
        {"touchpoint_id": 2, "contact_id": 1, "channel": "Email", "touchpoint_timestamp": ts(1, 10, 0)},
        {"touchpoint_id": 3, "contact_id": 99, "channel": "Email", "touchpoint_timestamp": ts(1, 1)}])
    flags = {r["touchpoint_id"]: r for r in prepare.flag_touches(c, t).collect()}
    assert set(flags) == {1, 2}
    assert flags[1]["is_first_touch"] and flags[1]["is_last_touch_before_mql"]
    assert not flags[2]["is_last_touch_before_mql"] and not flags[2]["is_last_touch_before_opp"]


def test_empty_inputs_do_not_raise(spark):
    c = contacts(spark, [])
    o = opportunities(spark, [])
    t = touchpoints(spark, [])
    assert funnel.funnel_waterfall(c).first()["leads"] == 0
    assert cohorts.acquisition_cohorts(c).count() == 0
    from funnelspark.operators import attribution
    assert attribution.rule_based_models(c, o, t).count() == 0
