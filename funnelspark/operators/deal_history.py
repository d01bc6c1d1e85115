"""What a deal looked like at any time, rebuilt from its edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.operators import prepare
from funnelspark.sources.deals import FIELDS

STATE = (*FIELDS, "is_deleted")


def deal_periods(opportunities: DataFrame, deal_updates: DataFrame) -> DataFrame:
    """(opportunity_id, primary_contact_id, valid_from, valid_to, stage, amount, win_probability, close_date, is_deleted):
    one row per period in which none of these values changed.

    A deal begins at midnight of its created_date with the values in `opportunities`; earlier edits count from then on.
    Edits of one moment make one change, and edits that change nothing begin no period. Periods of a deal follow one
    another without gap or overlap, the last one without an end.
    """
    begins = F.col("created_date").cast("timestamp_ntz")
    first = opportunities.select("opportunity_id", begins.alias("at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
                                 F.lit(None).cast("long").alias("update_id"), *FIELDS, F.lit(False).alias("is_deleted"))
    edits = deal_updates.dropDuplicates(["update_id"]).join(
        opportunities.select("opportunity_id", begins.alias("begins")), "opportunity_id")
    events = first.union(edits.select("opportunity_id", F.greatest("updated_at", "begins").alias("at"), "updated_at",
                                      "update_id", *STATE))
    deal = Window.partitionBy("opportunity_id")
    so_far = deal.orderBy(F.col("updated_at").asc_nulls_first(), "update_id")  # the row without an edit comes first
    states = events.select("opportunity_id", "at", F.lead("at").over(so_far).alias("next"), "updated_at", "update_id",
                           *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in STATE])
    states = states.where("next IS NULL OR next > at").withColumn("state", F.struct(*STATE))
    in_time = deal.orderBy("at")
    changes = (states.withColumn("before", F.lag("state").over(in_time))
               .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    periods = changes.select("opportunity_id", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"),
                             *STATE)
    return periods.join(opportunities.select("opportunity_id", "primary_contact_id"), "opportunity_id")


def touches_with_deals(periods: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Each touch of a deal's primary contact with the deal's stage and amount at that time; touches before it are left out.

    A contact has few deals of few periods each, so the join on the contact, limited by time, stays near the size of
    the touches.
    """
    people = periods.select(F.col("primary_contact_id").alias("contact_id")).distinct()
    touches = prepare.touches_of(people, touchpoints).select("touchpoint_id", "contact_id", "touchpoint_timestamp", "channel")
    at = F.col("touchpoint_timestamp")
    in_period = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return touches.join(periods, (F.col("contact_id") == F.col("primary_contact_id")) & in_period).select(
        *touches.columns, "opportunity_id", "valid_from", "stage", "amount")


def with_touches(periods: DataFrame, touches: DataFrame) -> DataFrame:
    """The periods with the number of `touches` (see `touches_with_deals`) in each."""
    counts = touches.groupBy("opportunity_id", "valid_from").agg(F.count("*").alias("touches"))
    return periods.join(counts, ["opportunity_id", "valid_from"], "left").select(
        "opportunity_id", "valid_from", "valid_to", *STATE, F.coalesce("touches", F.lit(0).cast("long")).alias("touches"))
