"""Revenue roll-ups: spend, return on spend per channel and model, campaigns, content and months.

Campaign, content and monthly credit reuse the journey cells of `prepare.journey_cells` with a
different dimension (campaign, content asset) or anchor day (close date). The campaign table is a
small dimension: the planner broadcasts it when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import dates
from funnelspark.functions.numeric import ratio, rounded
from funnelspark.functions.ranking import top_k_ranked
from funnelspark.operators import attribution, prepare


def channel_spend(touchpoints: DataFrame) -> DataFrame:
    """Total touch cost per channel over all touches (NULL cost as 0), whole units."""
    t = prepare.distinct_touches(touchpoints)
    return t.groupBy("channel").agg(rounded(F.sum(F.coalesce(F.col("cost"), F.lit(0.0))), 0).alias("total_spend"))


def channel_revenue_from(matrix: DataFrame, spend: DataFrame) -> DataFrame:
    """Channel × model revenue with total spend, decay return on spend and decay revenue share."""
    j = matrix.join(spend, "channel", "left").withColumn(
        "total_spend", F.coalesce(F.col("total_spend"), F.lit(0.0)))
    share = F.col("time_decay") / F.sum("time_decay").over(Window.partitionBy())
    return j.select("channel", *settings.MODELS, "total_spend",
                    rounded(ratio("time_decay", "total_spend"), 2).alias("roas"),
                    rounded(share, 4).alias("decay_share"))


def channel_revenue(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    matrix = attribution.channel_comparison(contacts, opportunities, touchpoints)
    return channel_revenue_from(matrix, channel_spend(touchpoints))


def channel_model_roas_from(models: DataFrame, spend: DataFrame,
                            as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Each model's channel credit with the channel's total spend, ROAS and the report month."""
    j = models.join(spend, "channel", "left").withColumn(
        "total_spend", F.coalesce(F.col("total_spend"), F.lit(0.0)))
    return j.select("channel", "attributed_revenue", "conversions", "model", "total_spend",
                    rounded(ratio("attributed_revenue", "total_spend"), 2).alias("roas"),
                    F.lit(as_of.strftime("%Y-%m")).alias("month"))


def channel_model_roas(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                       as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    models = attribution.all_models(contacts, opportunities, touchpoints)
    return channel_model_roas_from(models, channel_spend(touchpoints), as_of)


def _campaign_cells(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    deals = prepare.won_deals(contacts, opportunities)
    return prepare.journey_cells(deals, prepare.touches_of(deals, touchpoints), ("campaign_id",))


def _campaign_credit(contacts, opportunities, touchpoints, campaigns) -> DataFrame:
    """Per campaign: unrounded signed-decay revenue (_rev), cost of those touches and contacts."""
    cells = _campaign_cells(contacts, opportunities, touchpoints).filter(F.col("campaign_id").isNotNull())
    agg = cells.groupBy("campaign_id").agg(
        F.sum(F.col("amount") * F.col("w_signed")).alias("_rev"), F.sum("cost").alias("_cost"),
        F.count_distinct("contact_id").alias("contacts"))
    camp = campaigns.select("campaign_id", "campaign_name", "channel")
    return agg.join(camp, "campaign_id", "left")


def _campaign_columns():
    return ["campaign_id", "campaign_name", "channel", rounded("_rev", 0).alias("attributed_revenue"),
            rounded("_cost", 0).alias("campaign_cost"), "contacts",
            rounded(ratio("_rev", "_cost"), 2).alias("roi")]


def campaign_revenue(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                     campaigns: DataFrame) -> DataFrame:
    """Per campaign: signed time-decay revenue of won journeys, cost of those touches, contacts, ROI.

    Weights are normalised over each deal's whole journey before touches without a campaign are left out.
    """
    return _campaign_credit(contacts, opportunities, touchpoints, campaigns).select(*_campaign_columns())


def top_campaigns(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                  campaigns: DataFrame, k: int = 20) -> DataFrame:
    """The `k` campaigns with the most signed time-decay revenue, with their revenue rank."""
    c = _campaign_credit(contacts, opportunities, touchpoints, campaigns)
    return (top_k_ranked(c, k, F.col("_rev"), [F.col("campaign_id")], "revenue_rank")
            .select(*_campaign_columns(), "revenue_rank"))


def content_revenue(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Signed time-decay revenue per content asset, each deal split over its content touches only."""
    deals = prepare.won_deals(contacts, opportunities)
    cells = prepare.journey_cells(deals, prepare.touches_of(deals, touchpoints), ("content_asset",),
                                  touch_filter=F.col("content_asset").isNotNull())
    agg = cells.groupBy("content_asset").agg(F.sum(F.col("amount") * F.col("w_signed")).alias("_rev"),
                                             F.count_distinct("contact_id").alias("contacts_influenced"))
    return agg.select("content_asset", rounded("_rev", 0).alias("attributed_revenue"), "contacts_influenced",
                      F.rank().over(Window.orderBy(F.col("_rev").desc())).cast("int").alias("revenue_rank"))


def monthly_channel_revenue(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Signed time-decay revenue per (close month, channel), decay anchored on the close date."""
    deals = (prepare.won_deals(contacts, opportunities).filter(F.col("closed_date").isNotNull())
             .withColumn("conv_date", F.col("closed_date")))
    cells = prepare.journey_cells(deals, prepare.touches_of(deals, touchpoints), ("channel",))
    return (cells.groupBy(dates.month_key("closed_date").alias("close_month"), "channel")
            .agg(rounded(F.sum(F.col("amount") * F.col("w_signed")), 0).alias("revenue")))


def top_campaigns_linear(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                         campaigns: DataFrame, k: int = 10) -> DataFrame:
    """The `k` campaign names with the most linear-credit revenue from won journeys."""
    cells = _campaign_cells(contacts, opportunities, touchpoints)
    names = campaigns.select("campaign_id", "campaign_name")
    j = cells.join(names, "campaign_id", "left")
    agg = j.groupBy("campaign_name").agg(F.sum(F.col("amount") * F.col("w_linear")).alias("_rev"),
                                         F.count_distinct("contact_id").alias("contacts"))
    return (agg.orderBy(F.col("_rev").desc(), F.col("campaign_name").asc_nulls_last()).limit(k)
            .select("campaign_name", rounded("_rev", 0).alias("attributed_revenue"), "contacts"))


def campaign_budget_pacing(campaigns: DataFrame, touchpoints: DataFrame, as_of: _dt.date,
                           margin: float = 0.1) -> DataFrame:
    """Per campaign: budget against touch spend up to `as_of`, and whether it is spent too fast or too slowly.

    The expected spend is the budget's share of the campaign's days gone by; a campaign is on track within
    `margin` of it. Without a budget or an end date there is none, and only a spend above the budget is flagged.
    """
    until = F.lit(as_of)
    touches = prepare.distinct_touches(touchpoints).where(F.to_date(prepare.TS) <= until)
    spent = touches.groupBy("campaign_id").agg(F.sum(F.coalesce("cost", F.lit(0.0))).alias("spent"))
    start, end, budget = F.col("start_date"), F.col("end_date"), F.col("budget")
    elapsed = (F.when(until >= end, 1.0).when(end.isNotNull() & (until <= start), 0.0)
               .otherwise(F.datediff(until, start) / F.datediff(end, start)))
    rows = campaigns.join(spent, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "budget", F.coalesce("spent", F.lit(0.0)).alias("spend"),
        (budget * elapsed).alias("expected_spend"),
        F.greatest(F.datediff(end, until), F.when(end.isNotNull(), 0)).alias("days_left"))
    spend, expected = F.col("spend"), F.col("expected_spend")
    pacing = (F.when(spend > (1 + margin) * expected, "over").when(spend < (1 - margin) * expected, "under")
              .when(expected.isNotNull(), "on_track").when(spend > budget, "over").otherwise("unknown"))
    return rows.select("campaign_id", "campaign_name", "budget", "spend", ratio("spend", "budget").alias("budget_used"),
                       "expected_spend", "days_left", pacing.alias("pacing"))
