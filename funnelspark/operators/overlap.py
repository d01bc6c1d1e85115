"""Which leads stood in a funnel stage while a campaign ran, and whether being reached by it went with moving on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import text
from funnelspark.operators import prepare

COUNTS = ("entered", "entered_moved", "ended", "ended_moved")


def stays_during(campaigns: DataFrame, stays: DataFrame) -> DataFrame:
    """(campaign_id, stage_name, stays, moved): stays that share a day with each campaign.

    A stay shares one when it was entered by the campaign's end and did not end before its start. So two running counts
    per stage answer all campaigns, and no stay is paired with a campaign: days, campaign starts and campaign ends are
    put in one order, whose length depends on the calendar and the campaigns only.
    """
    moved = F.col("moved").cast("long")
    entries = stays.groupBy("stage_name", F.col("entered_date").alias("day")).agg(
        F.count("*").alias("entered"), F.sum(moved).alias("entered_moved"))
    ends = stays.where("end_date IS NOT NULL").groupBy("stage_name", F.col("end_date").alias("day")).agg(
        F.count("*").alias("ended"), F.sum(moved).alias("ended_moved"))
    asked = campaigns.select("campaign_id", F.explode(F.array(*[F.lit(name) for name, _ in settings.MILESTONES])).alias(
        "stage_name"), F.inline(F.array(  # a start comes before, an end after what happened on its day
            F.struct(F.col("start_date").alias("day"), F.lit(-1).alias("place")),
            F.struct(F.coalesce("end_date", F.lit(_dt.date.max)).alias("day"), F.lit(1).alias("place")))))
    so_far = Window.partitionBy("stage_name").orderBy("day", F.coalesce("place", F.lit(0)))
    events = entries.unionByName(ends, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    known = events.select("campaign_id", "stage_name", "place", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS]).where("place IS NOT NULL")

    def shared(entered: str, ended: str):
        return F.sum(F.when(F.col("place") == 1, F.col(entered)).otherwise(-F.col(ended)))

    return known.groupBy("campaign_id", "stage_name").agg(
        shared("entered", "ended").alias("stays"), shared("entered_moved", "ended_moved").alias("moved"))


def campaign_overlap(campaigns: DataFrame, contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per campaign and stage: stays while it ran, those it reached by a touch on a shared day, and how many moved on.

    Stays and campaigns without an end go on; those that end before they start are left out. An Opportunity stay moved
    on when the lead was won, any other when it led to a later stage.
    """
    ran = campaigns.where("end_date IS NULL OR end_date >= start_date").select("campaign_id", "start_date", "end_date")
    moved = (F.coalesce(F.col("exit_reason") == "Converted", F.lit(False))
             | ((F.col("stage_name") == "Opportunity") & text.is_won_status("lead_status")))
    stays = (prepare.ended_stays(contacts, ["lead_status"]).where("end_date IS NULL OR end_date >= entered_date")
             .select("contact_id", "stage_name", "entered_date", "end_date", moved.alias("moved")))
    days = touchpoints.where("campaign_id IS NOT NULL").select(
        "contact_id", "campaign_id", F.to_date("touchpoint_timestamp").alias("day")).distinct()
    in_campaign = days.join(ran, "campaign_id").where("day >= start_date AND (end_date IS NULL OR day <= end_date)")
    reached = (in_campaign.select("contact_id", "campaign_id", "day").join(stays, "contact_id")
               .where("day >= entered_date AND (end_date IS NULL OR day <= end_date)")
               .select("contact_id", "campaign_id", "stage_name", "moved").distinct()
               .groupBy("campaign_id", "stage_name").agg(F.count("*").alias("reached"),
                                                         F.count_if("moved").alias("reached_moved_on")))
    none = F.lit(0).cast("long")
    return (stays_during(ran, stays).where("stays > 0").join(reached, ["campaign_id", "stage_name"], "left")
            .select("campaign_id", "stage_name", "stays", F.coalesce("reached", none).alias("reached"),
                    F.coalesce("reached_moved_on", none).alias("reached_moved_on"),
                    (F.col("moved") - F.coalesce("reached_moved_on", none)).alias("others_moved_on")))
