"""How many different leads were reached, answered from small stored summaries.

Counts of distinct leads cannot be added up over months or channels, but sketches of them can be merged. One sketch is
stored per month, channel and campaign type, and any selection is answered from the sketches alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions import dates
from funnelspark.operators import prepare
from funnelspark.sources import versions

# 2^15 registers of one byte keep the error of a count near 0.6 %, so one of 3 % is out of reach of chance.
SKETCH_SIZE = 15
DIMENSIONS = ("month", "channel", "campaign_type")


def reach_summaries(touchpoints: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(month, channel, campaign_type, touches, leads): exact touches and a sketch of the leads behind them."""
    touches = prepare.distinct_touches(touchpoints.select("touchpoint_id", "contact_id", "touchpoint_timestamp", "channel",
                                                          "campaign_id"))
    types = campaigns.select("campaign_id", "campaign_type")
    return (touches.join(types, "campaign_id", "left")
            .groupBy(dates.month_key("touchpoint_timestamp").alias("month"), "channel",
                     F.coalesce("campaign_type", F.lit("None")).alias("campaign_type"))
            .agg(F.count("*").alias("touches"), F.hll_sketch_agg("contact_id", SKETCH_SIZE).alias("leads")))


def store_reach(touchpoints: DataFrame, campaigns: DataFrame, table: str, months: Sequence[str] | None = None) -> None:
    """Summarise the touches, or only those of `months`, into `table`; its other months stay as they are."""
    if months is not None:
        touchpoints = touchpoints.where(dates.month_key("touchpoint_timestamp").isin(list(months)))
    versions.write_part(reach_summaries(touchpoints, campaigns), table, "month")


def read_reach(spark: SparkSession, table: str) -> DataFrame:
    """The latest summaries of every month."""
    return versions.read(spark, table, "month")


def reach(summaries: DataFrame, *by: str) -> DataFrame:
    """Touches and distinct leads of the given summaries in all, or for each value of `by`."""
    return summaries.groupBy(*by).agg(F.sum("touches").alias("touches"),
                                      F.hll_sketch_estimate(F.hll_union_agg("leads")).cast("double").alias("leads"))


def reach_cube(summaries: DataFrame) -> DataFrame:
    """`reach` for every combination of month, channel and campaign type, where null stands for all of them."""
    return summaries.cube(*DIMENSIONS).agg(
        F.sum("touches").alias("touches"),
        F.hll_sketch_estimate(F.hll_union_agg("leads")).cast("double").alias("leads"))
