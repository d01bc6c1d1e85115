"""How long leads stay in a stage, with the stays that still go on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.operators import prepare

EQUAL = 1e-9  # shares closer than this count as equal


def remaining_shares(contacts: DataFrame, as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier curve per stage: (stage_name, days, ended, still_open, remaining) for each length of stay.

    `remaining` is the estimated share of leads still in the stage after `days` days. A stay that goes on at `as_of`
    counts among those at risk up to its length so far, and never as ended. Stays are counted per stage and length
    before the curve is drawn, so its rows are bounded by the calendar, not by the leads.
    """
    stays = prepare.ended_stays(contacts).where(F.col("entered_date") <= F.lit(as_of))
    has_ended = F.coalesce(F.col("end_date") <= F.lit(as_of), F.lit(False))
    until = F.when(has_ended, F.greatest("end_date", "entered_date")).otherwise(F.lit(as_of))
    lengths = (stays.groupBy("stage_name", F.datediff(until, "entered_date").alias("days"))
               .agg(F.count_if(has_ended).alias("ended"), F.count_if(~has_ended).alias("still_open")))
    stage = Window.partitionBy("stage_name")
    at_risk = F.sum(F.col("ended") + F.col("still_open")).over(stage.orderBy(F.desc("days")))
    curve = lengths.withColumn("stayed", 1 - F.col("ended") / at_risk)
    return curve.select("stage_name", "days", "ended", "still_open",
                        F.product("stayed").over(stage.orderBy("days")).alias("remaining"))


def stage_survival(contacts: DataFrame, as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per stage: stays, those still open, the median length and the share that has left within 90 days.

    The median is null where more than half are estimated to stay on.
    """
    remaining = F.col("remaining")
    return remaining_shares(contacts, as_of).groupBy("stage_name").agg(
        F.sum(F.col("ended") + F.col("still_open")).alias("stays"), F.sum("still_open").alias("open_stays"),
        F.min(F.when(remaining <= 0.5 + EQUAL, F.col("days"))).alias("median_days"),
        (1 - F.coalesce(F.min(F.when(F.col("days") <= 90, remaining)), F.lit(1.0))).alias("exit_share_90"))
