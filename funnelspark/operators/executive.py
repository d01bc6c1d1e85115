"""Executive summaries: headline KPIs, quarterly revenue, segments, forecasts and KPI trends."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import dates, text
from funnelspark.functions.numeric import count_if, growth_pct, ratio, rounded
from funnelspark.functions.ranking import top_k_ranked
from funnelspark.operators import funnel, prepare
from funnelspark.session import scratch_folder, stored


def _won_deal_totals(opportunities: DataFrame) -> DataFrame:
    """One row: won deals' revenue (sum, NULL amounts skipped), mean amount and count; lost deals."""
    return opportunities.agg(
        F.sum(F.when(F.col("closed_won"), F.col("amount"))).alias("_rev"),
        F.avg(F.when(F.col("closed_won"), F.col("amount"))).alias("_avg"),
        count_if(F.col("closed_won")).alias("won_deals"),
        count_if(text.status_is("stage", "Closed_Lost")).alias("lost_deals"))


def kpi_summary(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One row of headline KPIs: stage totals, revenue, mean deal, won and lost deals and rates."""
    counts = prepare.contact_facts(contacts).agg(*funnel.stage_counts("total_"))
    deals = _won_deal_totals(opportunities)
    j = counts.crossJoin(deals)
    revenue = rounded(F.coalesce(F.col("_rev"), F.lit(0.0)), 0)
    return j.select(
        "total_leads", "total_mqls", "total_sqls", "total_sals", "total_opps", "total_won",
        revenue.alias("total_revenue"), rounded("_avg", 0).alias("avg_deal_size"), "won_deals", "lost_deals",
        rounded(ratio("total_mqls", "total_leads"), 4).alias("lead_to_mql"),
        rounded(ratio("total_sqls", "total_mqls"), 4).alias("mql_to_sql"),
        rounded(ratio("total_sals", "total_sqls"), 4).alias("sql_to_sal"),
        rounded(ratio("total_opps", "total_sals"), 4).alias("sal_to_opp"),
        rounded(ratio("total_won", "total_opps"), 4).alias("win_rate"),
        rounded(ratio("total_won", "total_leads"), 4).alias("end_to_end"),
        rounded(ratio(revenue, F.col("total_mqls")), 0).alias("revenue_per_mql"),
        rounded(ratio(revenue, F.col("total_leads")), 0).alias("revenue_per_lead"),
    )


def quarterly_revenue(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per close quarter of won leads: wins, revenue, mean deal, running total, prior quarter, growth."""
    won = (contacts.filter(text.is_won_status() & F.col("closed_date").isNotNull())
           .select("contact_id", dates.quarter_key("closed_date").alias("quarter")))
    deals = prepare.won_revenue_by_contact(opportunities)
    j = won.join(deals, "contact_id", "left")
    agg = j.groupBy("quarter").agg(F.count(F.lit(1)).alias("wins"),
                                   F.coalesce(F.sum("won_amount"), F.lit(0.0)).alias("revenue"),
                                   F.sum("won_deals").alias("_deals"))
    w = Window.orderBy("quarter")
    prior = F.lag("revenue").over(w)
    return agg.select(
        "quarter", "wins", "revenue", ratio("revenue", "_deals").alias("avg_deal"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_revenue"),
        prior.alias("prior_revenue"), rounded(growth_pct(F.col("revenue"), prior), 1).alias("growth_pct"))


def _segment_base(contacts: DataFrame, opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    acc = accounts.select("account_id", "industry", "company_size")
    rev = prepare.won_revenue_by_contact(opportunities)
    return prepare.contact_facts(contacts).join(acc, "account_id").join(rev, "contact_id", "left")


def top_industries(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, k: int = 10) -> DataFrame:
    """The `k` industries with the most won revenue, with leads, wins, mean deal and win rate."""
    c = _segment_base(contacts, opportunities, accounts)
    agg = c.groupBy("industry").agg(
        F.count(F.lit(1)).alias("contacts"), count_if(F.col("won")).alias("won_contacts"),
        count_if(F.col("has_opp")).alias("opps"),
        F.coalesce(F.sum("won_amount"), F.lit(0.0)).alias("won_revenue"), F.sum("won_amount_n").alias("_n"))
    ranked = agg.select(
        "industry", "contacts", "won_contacts", "opps", "won_revenue",
        ratio("won_revenue", "_n").alias("avg_deal"),
        rounded(ratio("won_contacts", "opps"), 4).alias("win_rate"))
    return top_k_ranked(ranked, k, F.col("won_revenue"), [F.col("industry").asc_nulls_last()], "revenue_rank")


def product_performance(opportunities: DataFrame) -> DataFrame:
    """Per product line: deals, wins, win rate, won revenue, mean won deal and mean days to close."""
    agg = opportunities.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("deals"), count_if(F.col("closed_won")).alias("wins"),
        F.sum(F.when(F.col("closed_won"), F.col("amount"))).alias("_rev"),
        F.avg(F.when(F.col("closed_won"), F.col("amount"))).alias("_avg"),
        F.avg(F.datediff("close_date", "created_date")).alias("_days"))
    return agg.select("product_line", "deals", "wins", rounded(ratio("wins", "deals"), 3).alias("win_rate"),
                      rounded(F.coalesce(F.col("_rev"), F.lit(0.0)), 0).alias("won_revenue"),
                      rounded("_avg", 0).alias("avg_won_deal"), rounded("_days", 1).alias("avg_days_to_close"))


def deal_forecast(opportunities: DataFrame) -> DataFrame:
    """Per open stage: deals, value, mean win probability and value × mean probability."""
    stage = F.trim(F.col("stage"))
    open_deals = opportunities.filter(~F.coalesce(F.lower(stage).isin("closed_won", "closed_lost"), F.lit(False)))
    agg = open_deals.groupBy(stage.alias("stage")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("value"), F.avg("win_probability").alias("_p"))
    return agg.select("stage", "deals", "value", rounded("_p", 3).alias("avg_probability"),
                      rounded(F.col("value") * F.col("_p"), 0).alias("forecast"))


def segment_performance(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per (industry, company size): funnel counts, conversion, mean deal and won revenue."""
    c = _segment_base(contacts, opportunities, accounts)
    agg = c.groupBy("industry", "company_size").agg(
        F.count(F.lit(1)).alias("lead_count"), count_if(F.col("has_mql")).alias("mql_count"),
        count_if(F.col("has_opp")).alias("opp_count"), count_if(F.col("won")).alias("won_count"),
        F.sum("won_amount").alias("_rev"), F.sum("won_amount_n").alias("_n"))
    return agg.select("industry", "company_size", "lead_count", "mql_count", "opp_count", "won_count",
                      rounded(ratio("won_count", "lead_count"), 4).alias("conversion_rate"),
                      rounded(ratio("_rev", "_n"), 0).alias("avg_deal_size"),
                      rounded(F.coalesce(F.col("_rev"), F.lit(0.0)), 0).alias("total_revenue"))


def kpi_cards(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Six headline KPIs as display text, with empty prior value and delta and status 'green'."""
    counts = prepare.contact_facts(contacts).agg(*funnel.stage_counts())
    j = counts.crossJoin(_won_deal_totals(opportunities))
    win = rounded(rounded(ratio("won", "opps"), 3) * 100, 1)
    rev_m = rounded(F.coalesce(F.col("_rev"), F.lit(0.0)) / 1e6, 1)
    cards = [
        ("Total MQLs", F.col("mqls").cast("string")),
        ("Total Opportunities", F.col("opps").cast("string")),
        ("Closed Won", F.col("won").cast("string")),
        ("Win Rate", F.concat(F.format_string("%.1f", win), F.lit("%"))),
        ("Total Revenue", F.concat(F.lit("$"), F.format_string("%.1f", rev_m), F.lit("M"))),
        ("Avg Deal Size", F.concat(F.lit("$"), rounded("_avg", 0).cast("long").cast("string"))),
    ]
    return j.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("kpi_name"), value.alias("current_value"),
                 F.lit(None).cast("string").alias("prior_value"), F.lit(None).cast("double").alias("delta_pct"),
                 F.lit("green").alias("status")) for name, value in cards])))


def kpi_deltas(contacts: DataFrame, opportunities: DataFrame,
               as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Seven KPIs for as_of's calendar month against the month before, with change and colour."""
    cur_start = as_of.replace(day=1)
    prev_start = (cur_start - _dt.timedelta(days=1)).replace(day=1)

    def in_month(col, start, end_incl):
        return (F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end_incl))

    prev_end = cur_start - _dt.timedelta(days=1)
    won = text.is_won_status()
    c = contacts.agg(*[
        count_if(cond).alias(f"{name}_{tag}")
        for tag, (s, e) in (("cur", (cur_start, as_of)), ("prior", (prev_start, prev_end)))
        for name, cond in (("mqls", in_month("mql_date", s, e)), ("sqls", in_month("sql_date", s, e)),
                           ("opportunities", in_month("opportunity_date", s, e)),
                           ("closed_won", won & in_month("closed_date", s, e)))])
    o = opportunities.filter(F.col("closed_won")).agg(*[
        agg(F.when(in_month("close_date", s, e), F.col("amount"))).alias(f"{name}_{tag}")
        for tag, (s, e) in (("cur", (cur_start, as_of)), ("prior", (prev_start, prev_end)))
        for name, agg in (("total_revenue", F.sum), ("avg_deal_size", F.avg))])
    j = c.crossJoin(o)
    kpis = ["mqls", "sqls", "opportunities", "closed_won", "total_revenue", "avg_deal_size"]
    rows = [F.struct(F.lit(k).alias("kpi"), F.col(f"{k}_cur").cast("double").alias("current_value"),
                     F.col(f"{k}_prior").cast("double").alias("prior_value")) for k in kpis]
    rows.append(F.struct(F.lit("win_rate").alias("kpi"),
                         ratio("closed_won_cur", "opportunities_cur").alias("current_value"),
                         ratio("closed_won_prior", "opportunities_prior").alias("prior_value")))
    long = j.select(F.inline(F.array(*rows)))
    cur, prev = F.col("current_value"), F.col("prior_value")
    delta = F.when(F.col("kpi") == "win_rate", F.when(prev != 0, F.lit(100.0) * (cur - prev))) \
        .otherwise(growth_pct(cur, prev))
    status = (F.when(delta.isNull() | (F.abs(delta) <= 2), "yellow").when(delta > 2, "green").otherwise("red"))
    return long.select("kpi", "current_value", "prior_value", delta.alias("delta"), status.alias("status"))


def mql_rolling_average(contacts: DataFrame) -> DataFrame:
    """Monthly MQLs over every calendar month from the first to the last MQL, with a 3-month mean."""
    counts = (contacts.filter(F.col("mql_date").isNotNull())
              .groupBy(dates.month_key("mql_date").alias("month")).agg(F.count(F.lit(1)).alias("mqls")))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence(dates.month_start("lo"), dates.month_start("hi"),
                                              F.expr("interval 1 month"))).alias("d")) \
        .select(dates.month_key("d").alias("month"))
    dense = months.join(counts, "month", "left").select("month", F.coalesce("mqls", F.lit(0)).cast("long").alias("mqls"))
    w = Window.orderBy("month").rowsBetween(-2, 0)
    return dense.select("month", "mqls", F.avg("mqls").over(w).alias("rolling_3m"))


def drop_alerts(contacts: DataFrame, lvr: DataFrame | None = None, lvr_floor: float = -10.0,
                conversion_fall: float = 0.9) -> DataFrame:
    """Months whose MQL growth is below `lvr_floor` % and weeks whose MQL conversion falls below
    `conversion_fall` × the previous week's."""
    from funnelspark.operators import velocity

    lvr = lvr if lvr is not None else velocity.lead_velocity_rate(contacts)
    monthly = lvr.filter(F.col("mqls_lvr_pct") < lvr_floor).select(
        F.lit("lvr_drop").alias("alert"), F.col("month").alias("period"), F.col("mqls_lvr_pct").alias("value"))
    weeks = (contacts.groupBy(dates.week_monday("created_date").alias("week"))
             .agg((count_if(F.col("mql_date").isNotNull()) / F.count(F.lit(1))).alias("rate")))
    prev = F.lag("rate").over(Window.orderBy("week"))
    weekly = (weeks.withColumn("prev", prev)
              .filter(F.col("rate") < F.lit(conversion_fall) * F.col("prev"))
              .select(F.lit("conversion_drop").alias("alert"), F.date_format("week", "yyyy-MM-dd").alias("period"),
                      (F.lit(100.0) * (F.col("rate") - F.col("prev")) / F.col("prev")).alias("value")))
    return monthly.unionByName(weekly)


def funnel_by_segment(contacts: DataFrame, accounts: DataFrame, touchpoints: DataFrame,
                      start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Funnel counts overall and by first-touch channel, industry and company size in a creation window.

    Each contact is expanded into its four (dimension, value) rows inside the map-side aggregate, one
    pass for all segmentations.
    """
    c = prepare.contact_facts(contacts)
    if start is not None:
        c = c.filter(F.col("created_date") >= F.lit(start))
    if end is not None:
        c = c.filter(F.col("created_date") <= F.lit(end))
    first = prepare.first_touch_channel(touchpoints).select("contact_id", F.col("channel").alias("_ch"))
    acc = accounts.select("account_id", "industry", "company_size")
    j = c.join(first, "contact_id", "left").join(acc, "account_id", "left")
    segs = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("channel").alias("dimension"), F.coalesce("_ch", F.lit("none")).alias("value")),
        F.struct(F.lit("industry").alias("dimension"), F.coalesce("industry", F.lit("Unknown")).alias("value")),
        F.struct(F.lit("company_size").alias("dimension"),
                 F.coalesce("company_size", F.lit("Unknown")).alias("value")))
    exploded = j.select("*", F.inline(segs))
    agg = exploded.groupBy("dimension", "value").agg(*funnel.stage_counts())
    return agg.withColumn("overall", ratio("won", "leads"))


def key_insights(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                 models: DataFrame | None = None) -> DataFrame:
    """One row of headline findings drawn from the funnel, velocity, attribution and cohort results."""
    from funnelspark.operators import attribution, cohorts, velocity

    if models is None:  # used twice, so stored once
        models = stored(attribution.all_models(contacts, opportunities, touchpoints),
                        scratch_folder(contacts.sparkSession, "models"))
    wf = funnel.funnel_waterfall(contacts).select("lead_to_mql", "mql_to_sql", "opp_to_won")
    lvr = velocity.lead_velocity_rate(contacts)
    recent = (lvr.withColumn("_r", F.row_number().over(Window.orderBy(F.col("month").desc())))
              .filter(F.col("_r") <= 3).agg(F.avg("mqls_lvr_pct").alias("avg_lvr_3m"))
              .withColumn("trend", F.when(F.col("avg_lvr_3m") > 0, "accelerating").otherwise("decelerating")))
    decay = models.filter(F.col("model") == "time_decay")
    top = decay.agg(F.min_by("channel", F.struct(-F.col("attributed_revenue"), F.col("channel")))
                    .alias("top_channel"))
    mkt = velocity.marketing_sourced_deals(opportunities, touchpoints).agg(
        ratio(F.sum(F.when(F.col("type") == "Marketing_Sourced", F.col("opps")).otherwise(0)),
              F.sum("opps")).alias("marketing_sourced_share"))
    acq = cohorts.acquisition_cohorts(contacts, digits=None)
    best = acq.agg(F.min_by("cohort_month", F.struct(-F.col("mql_to_won_rate"), F.col("cohort_month")))
                   .alias("best_cohort"))
    agree = attribution.model_agreement_from(models).select(F.col("score").alias("agreement"))
    return (wf.crossJoin(recent).crossJoin(top).crossJoin(mkt).crossJoin(best).crossJoin(agree)
            .select("lead_to_mql", "mql_to_sql", "opp_to_won", "avg_lvr_3m", "trend", "top_channel",
                    "marketing_sourced_share", "best_cohort", "agreement"))
