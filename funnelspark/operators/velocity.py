"""Lead and pipeline velocity: monthly growth, deal velocity, stage transitions and time to revenue."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import text
from funnelspark.functions.numeric import count_if, growth_pct, ratio, rounded
from funnelspark.operators import funnel, prepare


def lead_velocity_rate(contacts: DataFrame) -> DataFrame:
    """Per creation month: counts and unrounded month-over-month growth of MQLs, SQLs, opps and wins."""
    m = funnel.monthly_counts(contacts)
    w = Window.orderBy("month")
    return m.select("month", "new_leads", "mqls", "sqls", "opps", "won", *[
        growth_pct(F.col(x), F.lag(x).over(w)).alias(f"{x}_lvr_pct") for x in ("mqls", "sqls", "opps", "won")])


def deal_velocity(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (company size, industry, product line): deals × win rate × mean deal ÷ mean days to close.

    All deals count, open and lost included. The account join is planned at run time: broadcast when
    the accounts turn out small, otherwise a shuffle join whose skewed partitions are split.
    """
    o = opportunities.join(accounts.select("account_id", "company_size", "industry"), "account_id")
    agg = o.groupBy("company_size", "industry", "product_line").agg(
        F.count(F.lit(1)).alias("n_opps"),
        F.avg(F.col("closed_won").cast("double")).alias("win_rate"),
        F.avg("amount").alias("avg_deal"),
        F.avg(F.datediff("close_date", "created_date")).alias("avg_days"))
    velocity = F.when(F.col("avg_days") != 0,
                      F.col("n_opps") * F.col("win_rate") * F.col("avg_deal") / F.col("avg_days"))
    return agg.withColumn("deal_velocity", velocity)


def stage_transitions(contacts: DataFrame) -> DataFrame:
    """Per (from, to) stage: moves to the stage(s) entered on the contact's next later entry date.

    A contact's stays all come from its own row, so only the finished counts are shuffled.
    """
    stays = (contacts.select(prepare.stays_of_lead().alias("stays")).select("stays", F.inline("stays"))
             .where(F.col("stage_name").isin(*settings.ACTIVE_STAGES)))
    later = F.filter("stays", lambda s: s["entered_date"] > F.col("entered_date"))
    moved = stays.withColumn("next_date", F.array_min(F.transform(later, lambda s: s["entered_date"])))
    pairs = (moved.withColumn("next", F.explode(F.filter("stays", lambda s: s["entered_date"] == F.col("next_date"))))
             .select(F.col("stage_name").alias("from_stage"), F.col("next.stage_name").alias("to_stage"),
                     F.datediff("exited_date", "entered_date").alias("days_in_stage")))
    return pairs.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("days_in_stage").alias("avg_days"),
        F.min("days_in_stage").cast("int").alias("min_days"))


def acceleration_index(contacts: DataFrame, as_of: _dt.date = settings.DEFAULT_AS_OF,
                       scale: float = 3.0) -> DataFrame:
    """scale × MQLs of the last 30 days ÷ MQLs of the 60 days before (a flat rate gives scale / 2)."""
    d = F.col("mql_date")
    a = F.lit(as_of)
    agg = contacts.agg(
        count_if((d >= F.date_sub(a, 30)) & (d <= a)).alias("recent_mqls"),
        count_if((d >= F.date_sub(a, 90)) & (d < F.date_sub(a, 30))).alias("prior_mqls"))
    return agg.select("recent_mqls", "prior_mqls",
                      rounded(F.lit(scale) * ratio("recent_mqls", "prior_mqls"), 3).alias("index"))


def _won_first_touch(contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    won = (contacts.filter(text.is_won_status() & F.col("closed_date").isNotNull())
           .select("contact_id", "closed_date"))
    first = prepare.first_touch_channel(touchpoints.join(won, "contact_id", "left_semi"))
    return won.join(first, "contact_id").withColumn(
        "days", F.datediff("closed_date", F.to_date("first_touch_at")))


def time_to_revenue(contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Mean days from a won lead's first touch to its close (1 decimal), over won leads with a touch."""
    j = _won_first_touch(contacts, touchpoints)
    return j.agg(rounded(F.avg("days"), 1).alias("avg_days"), F.count(F.lit(1)).alias("n"))


def time_to_revenue_by_channel(contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Days from first touch to close for won leads, per first-touch channel."""
    j = _won_first_touch(contacts, touchpoints)
    return j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), rounded(F.avg("days"), 1).alias("avg_days"),
        F.min("days").cast("int").alias("min_days"), F.max("days").cast("int").alias("max_days"))


def marketing_sourced_deals(opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Deals split by their primary contact's touches into marketing-sourced, -influenced or sales-only.

    First touch and "any non-sales touch" come from one grouped aggregate per contact, over channel
    codes and the fixed-width touch order key, so it is hash-based.
    """
    code = text.channel_code("channel")
    sales = F.lit(settings.CHANNELS.index("Outbound_Sales"))
    per_contact = touchpoints.groupBy("contact_id").agg(
        F.min_by(code, prepare.touch_key()).alias("_first_code"),
        F.max((code != sales).cast("int")).alias("_any_marketing"))
    o = opportunities.join(per_contact.withColumnRenamed("contact_id", "primary_contact_id"),
                           "primary_contact_id", "left")
    kind = (F.when(F.col("_first_code") != sales, F.lit("Marketing_Sourced"))
            .when(F.col("_any_marketing") == 1, F.lit("Marketing_Influenced"))
            .otherwise(F.lit("Sales_Only")))
    return (o.groupBy(kind.alias("type"))
            .agg(F.count(F.lit(1)).alias("opps"), F.sum("amount").alias("_value"),
                 F.avg(F.col("closed_won").cast("double")).alias("_win"), F.avg("amount").alias("_avg"))
            .select("type", "opps", rounded(F.coalesce(F.col("_value"), F.lit(0.0)), 0).alias("deal_value"),
                    rounded("_win", 3).alias("win_rate"), rounded("_avg", 0).alias("avg_deal")))
