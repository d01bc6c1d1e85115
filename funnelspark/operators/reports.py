"""Periodic reports: daily, weekly and monthly sections computed for an explicit as-of date.

Every windowed count takes `as_of` as a parameter instead of reading the clock, and ignores dates after
it, so a report can be recomputed for any past day and gives the same answer on every run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import dates, text
from funnelspark.functions.numeric import count_if, growth_pct, ratio, rounded
from funnelspark.operators import funnel, prepare, revenue

AS_OF = settings.DEFAULT_AS_OF


def daily_mqls(contacts: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Today's MQLs against the daily mean of the seven days before."""
    d, a = F.col("mql_date"), F.lit(as_of)
    agg = contacts.agg(count_if(d == a).alias("today_mqls"),
                       count_if((d >= F.date_sub(a, 7)) & (d <= F.date_sub(a, 1))).alias("_prior"))
    avg = rounded(F.col("_prior") / F.lit(7.0), 1)
    return agg.select("today_mqls", avg.alias("prior_7d_avg"), (F.col("today_mqls") - avg).alias("change"))


def recent_mqls(contacts: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """MQLs in the eight days ending at the latest MQL date on or before as_of, and that count ÷ 7."""
    # MQLs per day first: a table bounded by the calendar, on which the latest day is a window maximum.
    per_day = (contacts.filter(F.col("mql_date") <= F.lit(as_of))
               .groupBy("mql_date").agg(F.count(F.lit(1)).alias("_n")))
    latest = F.max("mql_date").over(Window.partitionBy())
    agg = (per_day.withColumn("_m", latest)
           .agg(F.sum(F.when(F.col("mql_date") >= F.date_sub(F.col("_m"), 7), F.col("_n"))).alias("_recent")))
    recent = F.coalesce(F.col("_recent"), F.lit(0)).cast("long")
    return agg.select(recent.alias("recent_mqls"), rounded(recent / F.lit(7.0), 1).alias("daily_avg"))


def weekly_funnel(contacts: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Leads created this week, last week and the two weeks before, with their funnel counts."""
    d, a = F.col("created_date"), F.lit(as_of)
    bucket = (F.when((d >= F.date_sub(a, 7)) & (d <= a), "this_week")
              .when((d >= F.date_sub(a, 14)) & (d < F.date_sub(a, 7)), "last_week")
              .when((d >= F.date_sub(a, 28)) & (d < F.date_sub(a, 14)), "prior_4wk"))
    c = prepare.contact_facts(contacts).withColumn("period", bucket).filter(F.col("period").isNotNull())
    agg = c.groupBy("period").agg(F.count(F.lit(1)).alias("leads"), count_if(F.col("has_mql")).alias("mqls"),
                                  count_if(F.col("has_opp")).alias("opps"), count_if(F.col("won")).alias("won"))
    return agg.select("period", "leads", "mqls", "opps", "won",
                      rounded(ratio("mqls", "leads"), 3).alias("mql_rate"),
                      rounded(ratio("won", "opps"), 3).alias("win_rate"))


def month_vs_prior(contacts: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """MQLs, opportunities and wins in as_of's month (up to as_of) and the month before."""
    cur = as_of.replace(day=1)
    prev = (cur - _dt.timedelta(days=1)).replace(day=1)

    def counts(col, extra=None):
        c = F.col(col)
        cond_cur = (c >= F.lit(cur)) & (c <= F.lit(as_of))
        cond_prev = (c >= F.lit(prev)) & (c < F.lit(cur))
        if extra is not None:
            cond_cur, cond_prev = cond_cur & extra, cond_prev & extra
        return count_if(cond_cur), count_if(cond_prev)

    parts = {"mqls": counts("mql_date"), "opportunities": counts("opportunity_date"),
             "wins": counts("closed_date", text.is_won_status())}
    agg = contacts.agg(*[x.alias(f"{k}_{i}") for k, pair in parts.items() for i, x in enumerate(pair)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(f"{k}_0").alias("this_month"), F.col(f"{k}_1").alias("last_month"))
        for k in parts])))


def recent_velocity(contacts: DataFrame, as_of: _dt.date = AS_OF, months: int = 8) -> DataFrame:
    """The last `months` creation months with MQLs, opportunities and MQL growth (1 decimal)."""
    m = funnel.monthly_counts(contacts, as_of=as_of)
    w = Window.orderBy("month")
    g = m.select("month", "mqls", "opps",
                 rounded(growth_pct(F.col("mqls"), F.lag("mqls").over(w)), 1).alias("mql_lvr_pct"))
    latest = Window.orderBy(F.col("month").desc())
    return g.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") <= months).drop("_r")


def first_touch_performance(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Leads, wins and won revenue per first-touch channel; untouched leads form the NULL channel."""
    first = prepare.first_touch_channel(touchpoints).select("contact_id", "channel")
    rev = prepare.won_revenue_by_contact(opportunities)
    c = prepare.contact_facts(contacts).join(first, "contact_id", "left").join(rev, "contact_id", "left")
    return c.groupBy("channel").agg(F.count(F.lit(1)).alias("leads"), count_if(F.col("won")).alias("won"),
                                    F.coalesce(F.sum("won_amount"), F.lit(0.0)).alias("revenue"))


def status_counts(contacts: DataFrame) -> DataFrame:
    """Contacts per lead status: canonical spelling when it matches a status word, else the trimmed
    text; NULL status is written 'null'."""
    raw = F.trim(F.col("lead_status"))
    known = text.canonical(F.col("lead_status"), settings.STATUSES, None, spaces_as_underscores=False)
    status = F.coalesce(known, raw, F.lit("null"))
    return contacts.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------------------- reports

def daily_report(contacts: DataFrame, opportunities: DataFrame, as_of: _dt.date = AS_OF) -> dict:
    """Sections (frame, keys): contacts per status, MQLs of the last eight days, total won revenue."""
    c = contacts.filter(F.col("created_date") <= F.lit(as_of))
    total = (opportunities.filter(F.col("closed_won") & ~(F.col("close_date") > F.lit(as_of)))
             .agg(rounded(F.coalesce(F.sum("amount"), F.lit(0.0)), 0).alias("total_revenue")))
    return {
        "funnel_snapshot": (status_counts(c), ["status"]),
        "mql_7d_avg": (recent_mqls(contacts, as_of), []),
        "total_revenue": (total, []),
    }


def weekly_report(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                  campaigns: DataFrame, as_of: _dt.date = AS_OF) -> dict:
    """Sections: recent lead velocity, top campaigns by linear credit, slowest stages."""
    return {
        "velocity_trend": (recent_velocity(contacts, as_of), ["month"]),
        "top_campaigns": (revenue.top_campaigns_linear(contacts, opportunities, touchpoints, campaigns),
                          ["campaign_name"]),
        "bottlenecks": (funnel.slowest_stages(contacts), ["stage_name"]),
    }


def monthly_report(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> dict:
    """Sections: all-time lead and deal totals, revenue totals and first-touch channel results."""
    c = prepare.contact_facts(contacts).agg(
        F.count(F.lit(1)).alias("total_leads"), count_if(F.col("has_mql")).alias("total_mqls"),
        count_if(F.col("has_opp")).alias("total_opps"), count_if(F.col("won")).alias("total_won"))
    summary = c.withColumn("win_rate", rounded(ratio("total_won", "total_opps"), 3))
    won = opportunities.filter(F.col("closed_won")).agg(
        rounded(F.coalesce(F.sum("amount"), F.lit(0.0)), 0).alias("total_revenue"),
        rounded(F.avg("amount"), 0).alias("avg_deal_size"), F.count(F.lit(1)).alias("won_deals"))
    return {
        "exec_summary": (summary, []),
        "revenue": (won, []),
        "by_channel": (first_touch_performance(contacts, opportunities, touchpoints), ["channel"]),
    }
