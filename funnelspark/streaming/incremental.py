"""Results that are kept up to date while feeds stream in, reworking only the leads that a batch concerns.

Each batch is added to a store that is split by a hash of the lead or deal, so that the past of those concerned is read
back without the rest. Their results are then computed anew by the same functions as in a batch run and replace the old
ones in a versioned table. A batch that is repeated after a failure adds copies to the store, which readers collapse, and
replaces results by equal ones; so neither the size of batches nor a restart changes the outcome.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelspark.operators import prepare, sessions
from funnelspark.session import scratch_folder, stored
from funnelspark.sources import schemas, versions
from funnelspark.sources.deals import apply_deal_updates, current_deals
from funnelspark.streaming.touches import touch_feed

BUCKETS = 64
TOUCH_COLUMNS = ("touchpoint_id", "contact_id", "touchpoint_timestamp", "channel", "cost")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def remember(rows: DataFrame, store: str, key: str) -> None:
    """Add `rows` to the store, in one partition for each bucket of `key`."""
    rows.withColumn("bucket", _bucket(key)).hint("rebalance", "bucket").write.mode("append").partitionBy(
        "bucket").parquet(store)


def recall(keys: DataFrame, store: str, key: str, schema: T.StructType) -> DataFrame:
    """The stored rows of `keys` (one column, `key`); partitions that hold none of them are not read."""
    spark = keys.sparkSession
    if not versions.exists(spark, store):
        return spark.createDataFrame([], schema)
    buckets = [r[0] for r in keys.select(_bucket(key)).distinct().collect()]  # at most BUCKETS
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(store)
    return stored.where(F.col("bucket").isin(buckets)).drop("bucket").join(keys.distinct(), key, "left_semi")


TOUCH_SCHEMA = T.StructType([schemas.TOUCHPOINTS[c] for c in TOUCH_COLUMNS])


def _start(feed: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, until_idle: bool) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if until_idle else writer.trigger(processingTime="1 minute")).start()


# ---------------------------------------------------------------------------------------------- sessions

def touch_sessions_stream(spark: SparkSession, feed: str, table: str, checkpoint: str, gap: _dt.timedelta = sessions.GAP,
                          max_files_per_trigger: int | None = None, until_idle: bool = True) -> StreamingQuery:
    """Keep the sessions of every contact up to date; `read_sessions` gives them.

    A touch counts however late it comes: the sessions of its contact are then formed anew.
    """
    def update(batch: DataFrame, _: int) -> None:
        new = batch.select(*TOUCH_COLUMNS).persist()
        try:
            remember(new, f"{table}/touches", "contact_id")
            touches = recall(new.select("contact_id"), f"{table}/touches", "contact_id", TOUCH_SCHEMA)
            versions.write_part(sessions.touch_sessions(prepare.distinct_touches(touches), gap), f"{table}/sessions",
                                "contact_id")
        finally:
            new.unpersist()

    return _start(touch_feed(spark, feed, max_files_per_trigger), update, checkpoint, until_idle)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    return versions.read(spark, f"{table}/sessions", "contact_id")


# ------------------------------------------------------------------------------------------- attribution

def deal_credit(contacts: DataFrame, deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Time-decay credit of each won deal: (opportunity_id, channel, touches, attributed_revenue)."""
    cells = prepare.journey_cells(prepare.won_deals(contacts, deals), touches)
    return cells.groupBy("opportunity_id", "channel").agg(
        F.sum("touches").alias("touches"), F.sum(F.col("amount") * F.col("w_decay")).alias("attributed_revenue"))


def attribution_stream(contacts: DataFrame, opportunities: DataFrame, touch_folder: str, edit_folder: str, table: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       until_idle: bool = True) -> StreamingQuery:
    """Keep the credit of every won deal up to date with new touches and deal edits; `read_credit` gives it.

    Both feeds form one stream, so that no two updates run at the same time. Edits of deals that `opportunities` does
    not hold change nothing.
    """
    spark = contacts.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        """Stored, since many later steps read it: their plans would otherwise repeat all that led to it."""
        return stored(df, scratch_folder(spark, "concerned"))

    def update(batch: DataFrame, _: int) -> None:
        batch.persist()
        try:
            touches = batch.where("touch IS NOT NULL").select("touch.*")
            edits = batch.where("edit IS NOT NULL").select("edit.*")
            remember(touches, f"{table}/touches", "contact_id")
            remember(edits, f"{table}/edits", "opportunity_id")
            edited = opportunities.join(edits.select("opportunity_id").distinct(), "opportunity_id", "left_semi")
            concerned = touches.select("contact_id").union(edited.select("primary_contact_id")).distinct()
            deals = kept(opportunities.join(concerned, F.col("primary_contact_id") == F.col("contact_id"), "left_semi"))
            own_edits = recall(deals.select("opportunity_id"), f"{table}/edits", "opportunity_id", schemas.DEAL_UPDATES)
            current = kept(current_deals(apply_deal_updates(deals, own_edits)[0]))
            buyers = current.where("closed_won").select(F.col("primary_contact_id").alias("contact_id"))
            journeys = prepare.distinct_touches(recall(buyers, f"{table}/touches", "contact_id", TOUCH_SCHEMA))
            # A deal without credit, such as one reopened or deleted, gets a row without a channel.
            credit = deals.select("opportunity_id").join(deal_credit(contacts, current, journeys), "opportunity_id", "left")
            versions.write_part(credit, f"{table}/credit", "opportunity_id")
        finally:
            batch.unpersist()

    def feed(folder: str, schema: T.StructType, columns: list[str]) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder).select(F.struct(*columns).alias("row"))

    touches = feed(touch_folder, schemas.TOUCHPOINTS, list(TOUCH_COLUMNS))
    edits = feed(edit_folder, schemas.DEAL_UPDATES, schemas.DEAL_UPDATES.fieldNames())
    none = [F.lit(None).cast(df.schema["row"].dataType) for df in (touches, edits)]
    both = touches.select(F.col("row").alias("touch"), none[1].alias("edit")).union(
        edits.select(none[0].alias("touch"), F.col("row").alias("edit")))
    return _start(both, update, checkpoint, until_idle)


def read_credit(spark: SparkSession, table: str) -> DataFrame:
    return versions.read(spark, f"{table}/credit", "opportunity_id").where("channel IS NOT NULL")
