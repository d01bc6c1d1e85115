"""Applying the deal edit feed to the deal table.

Edits of one deal apply in (updated_at, update_id) order and each non-null field overwrites the value so far, so
the current value of a field is the one carried by the deal's latest edit that sets it. The table keeps, for each
deal and field, the latest edit applied, and keeps deleted deals as marked rows. So a feed may arrive in any order,
in parts over several merges, or again: the table ends up the same.

The table and the updates of unknown deals are kept as numbered versions (see `sources.versions`). A merge writes only
the deals that its feed edits, so its cost follows the feed and not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.sources import versions

FIELDS = ("stage", "amount", "win_probability", "close_date")
STATE_COLUMNS = ("opportunity_id", "account_id", "primary_contact_id", "stage", "amount", "win_probability",
                 "close_date", "closed_won", "last_updated_at")


def _edit(value: str):
    return F.struct(F.col("updated_at").alias("t"), F.col("update_id").alias("u"), F.col(value).alias("v"))


def apply_deal_updates(deals: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deals with their latest edits in column `applied`, updates that name an unknown deal).

    Identical repeated update rows count once. The deals' own columns keep their first values; `current_deals`
    shows them as edited.
    """
    feed = updates.dropDuplicates()
    ids = deals.select("opportunity_id")
    latest = (feed.join(ids, "opportunity_id", "left_semi").groupBy("opportunity_id")
              .agg(*[F.max(F.when(F.col(f).isNotNull(), _edit(f))).alias(f"new_{f}") for f in FIELDS],
                   F.max(_edit("is_deleted")).alias("new_last")))

    def newest(name: str):
        new = F.col(f"new_{name}")
        return (F.greatest(F.col(f"applied.{name}"), new) if "applied" in deals.columns else new).alias(name)

    applied = F.struct(*[newest(name) for name in (*FIELDS, "last")])
    own = [deals[c] for c in deals.columns if c != "applied"]
    merged = deals.join(latest, "opportunity_id", "left").select(*own, applied.alias("applied"))
    unknown = feed.join(ids, "opportunity_id", "left_anti").withColumn("reason", F.lit("unknown opportunity_id"))
    return merged, unknown


def current_deals(merged: DataFrame) -> DataFrame:
    """Deals as their edits leave them, without the deleted ones."""
    kept = merged.where(~F.coalesce("applied.last.v", F.lit(False)))
    shown = kept.select(*[c for c in merged.columns if c not in (*FIELDS, "closed_won", "applied")],
                        *[F.coalesce(f"applied.{f}.v", f).alias(f) for f in FIELDS],
                        F.col("applied.last.t").alias("last_updated_at"))
    return shown.withColumn("closed_won", F.coalesce(F.col("stage") == "Closed_Won", F.lit(False)))


def merge_deal_updates(spark: SparkSession, table: str, updates: DataFrame,
                       deals: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge `updates` into the deal table; return (current deals, all updates quarantined so far).

    `deals` gives the table's first rows and is needed only where it does not exist yet. The deals are written last, so
    a merge that was stopped can be run again.
    """
    held, quarantine = f"{table}/deals", f"{table}/quarantine"
    if not versions.is_complete(spark, held):
        if deals is None:
            raise ValueError(f"no deal table at {table} and no deals to begin it with")
        merged, unknown = apply_deal_updates(deals, updates)
        versions.write(unknown, quarantine)
        versions.write(merged, held)
    else:
        edited = versions.read(spark, held, "opportunity_id").join(
            updates.select("opportunity_id").distinct(), "opportunity_id", "left_semi")
        merged, unknown = apply_deal_updates(edited, updates)
        versions.write_part(unknown, quarantine, "update_id")
        versions.write_part(merged, held, "opportunity_id")
    return (current_deals(versions.read(spark, held, "opportunity_id")),
            versions.read(spark, quarantine, "update_id"))
