"""Analyses without a SQL statement, checked against plain pandas versions of their definitions."""

import itertools
import math
import os

import pandas as pd
import pytest

from funnelspark import jobs, settings
from funnelspark.operators import attribution
from funnelspark.sources.tables import load_tables

TABLE_SETS = ("sf0.001", "odd")


def half_up(x, digits):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    q = 10 ** digits
    return math.floor(abs(x) * q + 0.5) / q * (1 if x >= 0 else -1)


def agreement(stacked: pd.DataFrame):
    tops = {}
    for model, g in stacked.groupby("model"):
        g = g.sort_values(["attributed_revenue", "channel"], ascending=[False, True])
        tops[model] = frozenset(g["channel"].head(3))
    pairs = list(itertools.combinations(sorted(tops), 2))
    equal = sum(1 for a, b in pairs if tops[a] == tops[b])
    score = 1.0 if not pairs else half_up(equal / len(pairs), 3)
    level = "high" if score >= 0.8 else "moderate" if score >= 0.5 else "low"
    return score, equal, len(pairs), level


def variance_top3(stacked: pd.DataFrame):
    rows = []
    for channel, g in stacked.groupby("channel"):
        v = g["attributed_revenue"].dropna()
        var = v.var(ddof=1) if len(v) >= 2 else None
        sd = v.std(ddof=1) if len(v) >= 2 else None
        mean = v.mean()
        cv = None if sd is None or mean == 0 else sd / mean
        rows.append((channel, var, sd, cv))
    rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    return [(c, var, sd, cv, i + 1) for i, (c, var, sd, cv) in enumerate(rows[:3])]


def made_up_models(spark):
    # Made-up stacked credit: three models share a top-3 set, one differs, one has only two channels and
    # two channels tie on revenue inside a model.
    rows = []
    base = {"Email": 50.0, "Events": 40.0, "Direct": 30.0, "Partner": 10.0}
    for m in ("first_touch", "last_touch", "linear"):
        rows += [(ch, v, 1, m) for ch, v in base.items()]
    rows += [("Partner", 90.0, 1, "time_decay"), ("Email", 40.0, 1, "time_decay"),
             ("Events", 40.0, 1, "time_decay"), ("Direct", 40.0, 1, "time_decay")]
    rows += [("Email", 5.0, 1, "position_based"), ("Events", 5.0, 1, "position_based")]
    return spark.createDataFrame(rows, attribution.CREDIT_SCHEMA)


def check_agreement_and_variance(stacked_df):
    stacked = stacked_df.toPandas()
    got = attribution.model_agreement_from(stacked_df).collect()
    assert len(got) == 1
    assert tuple(got[0]) == pytest.approx(agreement(stacked))
    matrix = attribution.channel_comparison_from(stacked_df)
    long = matrix.toPandas().melt(id_vars="channel", value_vars=list(settings.MODELS),
                                  var_name="model", value_name="attributed_revenue")
    want = variance_top3(long)
    got = [tuple(r) for r in attribution.model_variance_from(matrix).orderBy("rank").collect()]
    assert [(g[0], g[4]) for g in got] == [(w[0], w[4]) for w in want]
    for g, w in zip(got, want):
        for a, b in zip(g[1:4], w[1:4]):
            assert (a is None and (b is None or math.isnan(b))) or a == pytest.approx(b, rel=1e-9)


def test_agreement_and_variance_on_made_up_models(spark):
    check_agreement_and_variance(made_up_models(spark))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_agreement_and_variance_on_tables(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    check_agreement_and_variance(jobs.all_models(spark, base).cache())


def cohort_members(contacts: pd.DataFrame) -> pd.DataFrame:
    m = contacts[contacts["mql_date"].notna()].copy()
    m["cohort_month"] = pd.to_datetime(m["mql_date"]).dt.strftime("%Y-%m")
    return m


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_best_worst_cohorts(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    m = cohort_members(load_tables(spark, base).contacts.toPandas())
    m["won"] = m["lead_status"].fillna("").str.strip().str.lower() == "closed_won"
    acq = m.groupby("cohort_month").agg(cohort_size=("contact_id", "size"), won=("won", "sum")).reset_index()
    acq["rate"] = acq["won"] / acq["cohort_size"]
    want = []
    for grp, asc in (("best", False), ("worst", True)):
        top = acq.sort_values(["rate", "cohort_month"], ascending=[asc, True]).head(3)
        want += [(grp, i + 1, r.cohort_month, r.cohort_size, half_up(r.rate, 4))
                 for i, r in enumerate(top.itertuples())]
    got = sorted(tuple(r) for r in jobs.best_worst_cohorts(spark, base).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_cohort_payback(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    t = load_tables(spark, base)
    m = cohort_members(t.contacts.toPandas())[["contact_id", "cohort_month"]]
    touches = t.touchpoints.toPandas()
    cost = (touches.groupby("touchpoint_id").agg(contact_id=("contact_id", "min"), cost=("cost", "min"))
            .fillna({"cost": 0.0}).groupby("contact_id")["cost"].sum())
    opps = t.opportunities.toPandas()
    won = opps[opps["closed_won"].fillna(False).astype(bool)].merge(
        m.rename(columns={"contact_id": "primary_contact_id"}), on="primary_contact_id")
    won["close_month"] = pd.to_datetime(won["close_date"]).dt.strftime("%Y-%m")
    won["amount"] = won["amount"].fillna(0.0)
    want = {}
    for cohort, members in m.groupby("cohort_month"):
        acquisition = float(cost.reindex(members["contact_id"]).fillna(0.0).sum())
        monthly = won[won["cohort_month"] == cohort].groupby("close_month")["amount"].sum().sort_index()
        running, payback = 0.0, None
        for month, revenue in monthly.items():
            running += revenue
            if running >= acquisition:
                payback = month
                break
        months = None
        if payback is not None:
            (y1, m1), (y0, m0) = map(int, payback.split("-")), map(int, cohort.split("-"))
            months = (y1 - y0) * 12 + (m1 - m0)
        want[cohort] = (acquisition, float(monthly.sum()), payback, months)
    got = {r["cohort_month"]: (r["acquisition_cost"], r["total_revenue"], r["payback_month"], r["months_to_payback"])
           for r in jobs.cohort_payback(spark, base).collect()}
    assert set(got) == set(want)
    for k, (a, r, p, n) in want.items():
        ga, gr, gp, gn = got[k]
        assert ga == pytest.approx(a) and gr == pytest.approx(r) and (gp, gn) == (p, n), k


def _is_won(status: pd.Series) -> pd.Series:
    return status.fillna("").str.strip().str.lower() == "closed_won"


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_kpi_deltas(spark, data_dir, table_set):
    import datetime as dt

    base = os.path.join(data_dir, table_set)
    t = load_tables(spark, base)
    c, o = t.contacts.toPandas(), t.opportunities.toPandas()
    as_of = settings.DEFAULT_AS_OF
    cur_start = as_of.replace(day=1)
    prior_end = cur_start - dt.timedelta(days=1)
    periods = {"cur": (cur_start, as_of), "prior": (prior_end.replace(day=1), prior_end)}

    def in_period(col, p):
        s, e = periods[p]
        d = pd.to_datetime(col).dt.date
        return col.notna() & (d >= s) & (d <= e)

    won_c = _is_won(c["lead_status"])
    won_o = o[o["closed_won"].fillna(False).astype(bool)]
    values = {}
    for p in periods:
        mask = in_period(won_o["close_date"], p)
        amounts = won_o.loc[mask, "amount"].dropna()
        opps = int(in_period(c["opportunity_date"], p).sum())
        won = int((won_c & in_period(c["closed_date"], p)).sum())
        values[p] = {"mqls": float(in_period(c["mql_date"], p).sum()), "sqls": float(in_period(c["sql_date"], p).sum()),
                     "opportunities": float(opps), "closed_won": float(won),
                     "total_revenue": float(amounts.sum()) if len(amounts) else None,
                     "avg_deal_size": float(amounts.mean()) if len(amounts) else None,
                     "win_rate": won / opps if opps else None}
    got = {r["kpi"]: r for r in jobs.kpi_deltas(spark, base).collect()}
    assert set(got) == set(values["cur"])
    for k in values["cur"]:
        cur, prior = values["cur"][k], values["prior"][k]
        if prior in (None, 0) or cur is None:
            delta = None
        elif k == "win_rate":
            delta = 100 * (cur - prior)
        else:
            delta = 100 * (cur - prior) / prior
        status = "yellow" if delta is None or abs(delta) <= 2 else "green" if delta > 0 else "red"
        r = got[k]
        assert (r["current_value"], r["prior_value"]) == (pytest.approx(cur), pytest.approx(prior)), k
        assert r["delta"] == pytest.approx(delta) and r["status"] == status, k


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_drop_alerts(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    c = load_tables(spark, base).contacts.toPandas()
    c = c[c["created_date"].notna()].copy()
    created = pd.to_datetime(c["created_date"])
    want = set()
    c["month"] = created.dt.strftime("%Y-%m")
    monthly = c.groupby("month")["mql_date"].count().sort_index()
    prev = None
    for month, mqls in monthly.items():
        if prev:
            pct = 100.0 * (mqls - prev) / prev
            if pct < -10:
                want.add(("lvr_drop", month, pct))
        prev = mqls
    c["week"] = (created - pd.to_timedelta(created.dt.weekday, unit="D")).dt.strftime("%Y-%m-%d")
    weekly = c.groupby("week").agg(leads=("contact_id", "size"), mqls=("mql_date", "count")).sort_index()
    prev = None
    for week, r in weekly.iterrows():
        rate = r["mqls"] / r["leads"]
        if prev is not None and rate < 0.9 * prev:
            want.add(("conversion_drop", week, 100.0 * (rate - prev) / prev))
        prev = rate
    got = {(r["alert"], r["period"]): r["value"] for r in jobs.drop_alerts(spark, base).collect()}
    assert set(got) == {(a, p) for a, p, _ in want}
    for a, p, v in want:
        assert got[(a, p)] == pytest.approx(v)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_revenue_reconciliation(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    o = load_tables(spark, base).opportunities.toPandas()
    won = float(o.loc[o["closed_won"].fillna(False).astype(bool), "amount"].fillna(0.0).sum())
    models = jobs.all_models(spark, base).toPandas()
    got = {r["model"]: r for r in jobs.revenue_reconciliation(spark, base).collect()}
    assert set(got) == {"time_decay", "linear"}
    for model in ("time_decay", "linear"):
        attributed = float(models.loc[models["model"] == model, "attributed_revenue"].sum())
        gap = None if won == 0 else half_up(100 * abs(attributed - won) / won, 2)
        r = got[model]
        assert r["won_revenue"] == pytest.approx(won) and r["attributed"] == pytest.approx(attributed)
        assert r["gap_pct"] == pytest.approx(gap)
        assert r["passed"] == (gap < 5 if model == "time_decay" else None)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_funnel_stage_health(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    wf = jobs.funnel_waterfall(spark, base).first()
    counts = [("New_Lead", wf["leads"]), ("MQL", wf["mqls"]), ("SQL", wf["sqls"]), ("SAL", wf["sals"]),
              ("Opportunity", wf["opps"]), ("Closed_Won", wf["won"])]
    got = {r["stage"]: r for r in jobs.funnel_stage_health(spark, base).collect()}
    assert set(got) == {s for s, _ in counts}
    prev = None
    for stage, n in counts:
        share = n / wf["leads"] if wf["leads"] else None
        step = 1.0 if prev is None else (n / prev if prev else None)
        band = "red" if step is None else "green" if step >= 0.5 else "orange" if step >= 0.25 else "red"
        r = got[stage]
        assert (r["count"], r["band"]) == (n, band), stage
        assert r["share_of_leads"] == pytest.approx(share) and r["step_rate"] == pytest.approx(step), stage
        prev = n


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_cohort_channel_mix(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    t = load_tables(spark, base)
    picks = {r["grp"]: r["cohort_month"] for r in jobs.best_worst_cohorts(spark, base).collect()
             if r["position"] == 1}
    members = cohort_members(t.contacts.toPandas())[["contact_id", "cohort_month"]]
    first = {r["contact_id"]: r["channel"] for r in jobs.first_touch_channel(spark, base).collect()}
    want = {}
    for grp, month in picks.items():
        ids = [i for i in members.loc[members["cohort_month"] == month, "contact_id"] if i in first]
        channels = pd.Series([first[i] for i in ids]).value_counts()
        for ch, n in channels.items():
            want[(grp, ch)] = (month, int(n), half_up(100.0 * n / len(ids), 1))
    got = {(r["grp"], r["channel"]): (r["cohort_month"], r["contacts"], r["pct"])
           for r in jobs.cohort_channel_mix(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_top_campaigns(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    # The unrounded revenue orders the campaigns; rounded revenue is shown. Compare orders through the
    # published rows, whose ranks must equal one plus the campaigns with strictly more revenue.
    from funnelspark.operators import revenue

    t = load_tables(spark, base)
    credit = (revenue._campaign_credit(t.contacts, t.opportunities, t.touchpoints, t.campaigns).toPandas()
              .rename(columns={"_rev": "rev"}))
    credit = credit.sort_values(["rev", "campaign_id"], ascending=[False, True], na_position="last")
    top = credit.head(20)
    revs = credit["rev"].dropna().tolist()
    want = [(int(r.campaign_id), 1 + sum(1 for v in revs if v > r.rev) if pd.notna(r.rev) else len(revs) + 1)
            for r in top.itertuples()]
    got = [(r["campaign_id"], r["revenue_rank"]) for r in jobs.top_campaigns(spark, base).collect()]
    assert got == want


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_kpi_cards(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    t = load_tables(spark, base)
    c, o = t.contacts.toPandas(), t.opportunities.toPandas()
    won_c = int(_is_won(c["lead_status"]).sum())
    opps = int(c["opportunity_date"].notna().sum())
    amounts = o.loc[o["closed_won"].fillna(False).astype(bool), "amount"].dropna()
    win = None if opps == 0 else half_up(half_up(won_c / opps, 3) * 100, 1)
    want = {
        "Total MQLs": str(int(c["mql_date"].notna().sum())),
        "Total Opportunities": str(opps),
        "Closed Won": str(won_c),
        "Win Rate": None if win is None else f"{win:.1f}%",
        "Total Revenue": f"${half_up(float(amounts.sum()) / 1e6, 1):.1f}M",
        "Avg Deal Size": None if amounts.empty else f"${int(half_up(float(amounts.mean()), 0))}",
    }
    got = {r["kpi_name"]: r for r in jobs.kpi_cards(spark, base).collect()}
    assert {k: r["current_value"] for k, r in got.items()} == want
    assert all(r["prior_value"] is None and r["delta_pct"] is None and r["status"] == "green" for r in got.values())


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_channel_revenue_and_model_roas(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    models = jobs.all_models(spark, base).toPandas()
    spend = {r["channel"]: r["total_spend"] for r in jobs.channel_spend(spark, base).collect()}
    roas = {(r["channel"], r["model"]): r for r in jobs.channel_model_roas(spark, base).collect()}
    assert len(roas) == len(models)
    for m in models.itertuples():
        r = roas[(m.channel, m.model)]
        s = spend.get(m.channel, 0.0) or 0.0
        assert r["attributed_revenue"] == pytest.approx(m.attributed_revenue) and r["total_spend"] == s
        assert r["roas"] == (None if s == 0 else pytest.approx(half_up(m.attributed_revenue / s, 2)))
        assert r["month"] == settings.DEFAULT_AS_OF.strftime("%Y-%m")
    decay = models[models["model"] == "time_decay"].set_index("channel")["attributed_revenue"]
    total = float(decay.sum())
    rows = {r["channel"]: r for r in jobs.channel_revenue(spark, base).collect()}
    assert set(rows) == set(models["channel"])
    for ch, r in rows.items():
        for model in settings.MODELS:
            v = models[(models["channel"] == ch) & (models["model"] == model)]["attributed_revenue"]
            assert r[model] == (pytest.approx(float(v.iloc[0])) if len(v) else None), (ch, model)
        s = spend.get(ch, 0.0) or 0.0
        td = decay.get(ch)
        assert r["total_spend"] == s
        assert r["roas"] == (None if s == 0 or td is None else pytest.approx(half_up(td / s, 2)))
        assert r["decay_share"] == (None if td is None else pytest.approx(half_up(td / total, 4)))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_key_insights(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    wf = jobs.funnel_waterfall(spark, base).first()
    lvr = jobs.lead_velocity_rate(spark, base).toPandas().sort_values("month")
    recent = lvr.tail(3)["mqls_lvr_pct"].dropna()
    avg = float(recent.mean()) if len(recent) else None
    models = jobs.all_models(spark, base).toPandas()
    decay = models[models["model"] == "time_decay"].sort_values(["attributed_revenue", "channel"],
                                                                   ascending=[False, True])
    mkt = jobs.marketing_sourced_deals(spark, base).toPandas()
    share = (float(mkt.loc[mkt["type"] == "Marketing_Sourced", "opps"].sum()) / float(mkt["opps"].sum())
             if len(mkt) and mkt["opps"].sum() else None)
    m = cohort_members(load_tables(spark, base).contacts.toPandas())
    m["won"] = _is_won(m["lead_status"])
    acq = m.groupby("cohort_month").agg(n=("contact_id", "size"), won=("won", "sum")).reset_index()
    acq["rate"] = acq["won"] / acq["n"]
    best = acq.sort_values(["rate", "cohort_month"], ascending=[False, True])["cohort_month"].iloc[0]
    agreement_score = jobs.model_agreement(spark, base).first()["score"]
    got = jobs.key_insights(spark, base).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["lead_to_mql"], r["mql_to_sql"], r["opp_to_won"]) == (wf["lead_to_mql"], wf["mql_to_sql"], wf["opp_to_won"])
    assert r["avg_lvr_3m"] == pytest.approx(avg)
    assert r["trend"] == ("accelerating" if avg is not None and avg > 0 else "decelerating")
    assert r["top_channel"] == decay["channel"].iloc[0]
    assert r["marketing_sourced_share"] == pytest.approx(share)
    assert r["best_cohort"] == best and r["agreement"] == agreement_score


def test_attribution_run_writes_matrix_and_score(spark, data_dir, tmp_path):
    from funnelspark.plans import runs

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    out = str(tmp_path / "attribution")
    got = runs.attribution_run(t.contacts, t.opportunities, t.touchpoints, output=out)
    models = jobs.all_models(spark, os.path.join(data_dir, "sf0.001"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, models.collect()))
    stored = spark.read.parquet(f"{out}/channel_credit")
    assert sorted(map(tuple, spark.read.parquet(f"{out}/channel_matrix").collect())) == \
        sorted(map(tuple, attribution.channel_comparison_from(stored).collect()))
    assert [tuple(r) for r in spark.read.parquet(f"{out}/model_agreement").collect()] == \
        [tuple(r) for r in attribution.model_agreement_from(stored).collect()]
