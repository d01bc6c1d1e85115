"""MQL-month cohorts: conversion, curves, revenue, retention and payback.

A contact's cohort is the month of its `mql_date`. Every analysis reduces touches and deals to at most
one row per contact (or per contact and month) before joining them to cohort members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import dates, text
from funnelspark.functions.numeric import count_if, ratio, rounded
from funnelspark.operators import prepare

MONTHS = 12


def members(contacts: DataFrame) -> DataFrame:
    """Contacts with an MQL date, their cohort_month and funnel flags."""
    return (prepare.contact_facts(contacts).filter(F.col("mql_date").isNotNull())
            .withColumn("cohort_month", dates.month_key("mql_date")))


def _conversion_counts() -> list:
    return [F.count(F.lit(1)).alias("cohort_size"), count_if(F.col("has_sql")).alias("sql_count"),
            count_if(F.col("has_opp")).alias("opp_count"), count_if(F.col("won")).alias("won_count")]


def acquisition_cohorts(contacts: DataFrame, digits: int | None = 4) -> DataFrame:
    """Per cohort: size, SQL, opportunity and won counts, each as a rate of the size."""
    agg = members(contacts).groupBy("cohort_month").agg(*_conversion_counts())

    def rate(c: str):
        r = ratio(c, "cohort_size")
        return rounded(r, digits) if digits is not None else r

    return agg.select("cohort_month", "cohort_size", "sql_count", "opp_count", "won_count",
                      rate("sql_count").alias("mql_to_sql_rate"), rate("opp_count").alias("mql_to_opp_rate"),
                      rate("won_count").alias("mql_to_won_rate"))


def cohort_conversion_curves(contacts: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per cohort and month m = 0…months: members that reached SQL, opportunity and won by MQL + m months.

    Each member expands to months + 1 horizons inside the map-side aggregate, so only (cohort, m) keys
    are shuffled.
    """
    m = members(contacts).select("cohort_month", "mql_date", "sql_date", "opportunity_date", "closed_date",
                                 "won", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("m"))
    horizon = F.add_months(F.col("mql_date"), F.col("m"))
    agg = m.groupBy("cohort_month", "m").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        count_if(F.col("sql_date") <= horizon).alias("sql_by"),
        count_if(F.col("opportunity_date") <= horizon).alias("opp_by"),
        count_if(F.col("won") & (F.col("closed_date") <= horizon)).alias("won_by"))
    return agg.select("cohort_month", F.col("m").cast("int"), "cohort_size", "sql_by", "opp_by", "won_by",
                      ratio("sql_by", "cohort_size").alias("sql_rate"),
                      ratio("opp_by", "cohort_size").alias("opp_rate"),
                      ratio("won_by", "cohort_size").alias("won_rate"))


def channel_cohorts(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per first-touch channel: leads, stage counts, wins, won revenue and rates (untouched left out)."""
    first = prepare.first_touch_channel(touchpoints).select("contact_id", "channel")
    rev = prepare.won_revenue_by_contact(opportunities)
    c = prepare.contact_facts(contacts).join(first, "contact_id").join(rev, "contact_id", "left")
    agg = c.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cohort_size"), count_if(F.col("has_mql")).alias("mqls"),
        count_if(F.col("has_sql")).alias("sqls"), count_if(F.col("has_opp")).alias("opps"),
        count_if(F.col("won")).alias("won"),
        F.coalesce(F.sum("won_amount"), F.lit(0.0)).alias("revenue"))
    return agg.select("channel", "cohort_size", "mqls", "sqls", "opps", "won", "revenue",
                      ratio("won", "opps").alias("win_rate"), ratio("mqls", "cohort_size").alias("mql_rate"),
                      ratio("revenue", "cohort_size").alias("revenue_per_lead"))


def cohort_revenue(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per cohort: won revenue, mean deal, won leads, revenue per lead and running revenue."""
    rev = prepare.won_revenue_by_contact(opportunities)
    m = members(contacts).join(rev, "contact_id", "left")
    agg = m.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.coalesce(F.sum("won_amount"), F.lit(0.0)).alias("_rev"), F.sum("won_amount_n").alias("_n"),
        count_if(F.col("won")).alias("won_contacts"))
    running = F.sum("_rev").over(Window.orderBy("cohort_month")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return agg.select("cohort_month", "cohort_size", rounded("_rev", 0).alias("won_revenue"),
                      rounded(ratio("_rev", "_n"), 0).alias("avg_deal"), "won_contacts",
                      rounded(ratio("_rev", "cohort_size"), 0).alias("revenue_per_lead"),
                      rounded(running, 0).alias("cumulative_revenue"))


def cohort_retention(contacts: DataFrame, touchpoints: DataFrame, months: int = MONTHS) -> DataFrame:
    """Share of each cohort with a touch in each calendar month 0…months after its MQL month.

    Touches are first reduced to distinct (contact, month) pairs with a map-side aggregate.
    """
    mem = members(contacts).select("contact_id", "cohort_month")
    active_months = touchpoints.select("contact_id", dates.month_key("touchpoint_timestamp").alias("_tm")).distinct()
    sizes = mem.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (mem.join(active_months, "contact_id")
           .withColumn("m", dates.months_between_keys("_tm", "cohort_month"))
           .filter((F.col("m") >= 0) & (F.col("m") <= months))
           .groupBy("cohort_month", "m").agg(F.count(F.lit(1)).alias("active")))
    return act.join(sizes, "cohort_month").select(
        "cohort_month", F.col("m").cast("int"), "cohort_size", "active",
        rounded(ratio("active", "cohort_size"), 4).alias("retention"))


def cohort_months_to_stage(contacts: DataFrame) -> DataFrame:
    """For leads that reached SQL: whole 30-day periods from MQL to SQL, opportunity and a win."""
    m = members(contacts).filter(F.col("sql_date").isNotNull())

    def periods(col):
        return (F.datediff(col, F.col("mql_date")) / F.lit(30)).cast("int")

    return m.select("contact_id", "cohort_month", periods(F.col("sql_date")).alias("months_to_sql"),
                    periods(F.col("opportunity_date")).alias("months_to_opp"),
                    F.when(F.col("won"), periods(F.col("closed_date"))).alias("months_to_won"))


def best_worst_from(acq: DataFrame, k: int = 3) -> DataFrame:
    """Top and bottom `k` cohorts by MQL-to-won rate (ties by month), from unrounded acquisition rows."""
    rate = F.col("mql_to_won_rate")
    best = acq.withColumn("position", F.row_number().over(Window.orderBy(rate.desc(), "cohort_month")))
    worst = acq.withColumn("position", F.row_number().over(Window.orderBy(rate.asc(), "cohort_month")))
    cols = ["grp", F.col("position").cast("int").alias("position"), "cohort_month", "cohort_size",
            rounded(rate, 4).alias("mql_to_won_rate")]
    return (best.filter(F.col("position") <= k).withColumn("grp", F.lit("best")).select(*cols)
            .unionByName(worst.filter(F.col("position") <= k).withColumn("grp", F.lit("worst")).select(*cols)))


def best_worst_cohorts(contacts: DataFrame) -> DataFrame:
    return best_worst_from(acquisition_cohorts(contacts, digits=None))


def cohort_channel_mix(contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """First-touch channel counts and shares within the best and the worst cohort."""
    picks = (best_worst_cohorts(contacts).filter(F.col("position") == 1)
             .select("grp", "cohort_month"))
    first = prepare.first_touch_channel(touchpoints).select("contact_id", "channel")
    m = members(contacts).select("contact_id", "cohort_month").join(F.broadcast(picks), "cohort_month")
    counts = m.join(first, "contact_id").groupBy("grp", "cohort_month", "channel").agg(
        F.count(F.lit(1)).alias("contacts"))
    share = F.lit(100.0) * F.col("contacts") / F.sum("contacts").over(Window.partitionBy("grp"))
    return counts.select("grp", "cohort_month", "channel", "contacts", rounded(share, 1).alias("pct"))


def cohort_revenue_by_month(contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Won revenue and deal count per (cohort, close month of the deal)."""
    mem = members(contacts).select(F.col("contact_id").alias("primary_contact_id"), "cohort_month")
    won = opportunities.filter(F.col("closed_won")).join(mem, "primary_contact_id")
    return won.groupBy("cohort_month", dates.month_key("close_date").alias("close_month")).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("revenue"), F.count(F.lit(1)).alias("deals"))


def cohort_payback(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per cohort: touch cost of its members, won revenue and the first close month that covers the cost."""
    mem = members(contacts).select("contact_id", "cohort_month")
    cost_per_contact = (prepare.distinct_touches(touchpoints).groupBy("contact_id")
                        .agg(F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("_cost")))
    costs = (mem.join(cost_per_contact, "contact_id", "left").groupBy("cohort_month")
             .agg(F.coalesce(F.sum("_cost"), F.lit(0.0)).alias("acquisition_cost")))
    monthly = cohort_revenue_by_month(contacts, opportunities)
    running = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("close_month")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    paid = (monthly.withColumn("_cum", running).join(costs, "cohort_month")
            .groupBy("cohort_month")
            .agg(F.sum("revenue").alias("total_revenue"),
                 F.min(F.when(F.col("_cum") >= F.col("acquisition_cost"), F.col("close_month")))
                 .alias("payback_month")))
    out = costs.join(paid, "cohort_month", "left")
    return out.select("cohort_month", "acquisition_cost",
                      F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
                      "payback_month",
                      dates.months_between_keys("payback_month", "cohort_month").alias("months_to_payback"))


def icp_tier_cohorts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Acquisition cohorts split by the account's ICP score tier."""
    score = F.col("icp_score")
    tier = None
    for bound, label in settings.ICP_TIERS:
        if bound is None:
            tier = tier.when(score.isNotNull(), F.lit(label))
        else:
            tier = F.when(score >= bound, F.lit(label)) if tier is None else tier.when(score >= bound, F.lit(label))
    acc = accounts.select("account_id", tier.alias("_tier"))
    m = members(contacts).join(acc, "account_id", "left").withColumn(
        "icp_tier", F.coalesce(F.col("_tier"), F.lit("Unknown")))
    agg = m.groupBy("cohort_month", "icp_tier").agg(*_conversion_counts())
    return agg.select("cohort_month", "icp_tier", "cohort_size", "sql_count", "opp_count", "won_count",
                      rounded(ratio("won_count", "cohort_size"), 4).alias("mql_to_won_rate"))
