"""Bursts of touches of one lead."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions import text
from funnelspark.operators.prepare import TS, touch_key

GAP = _dt.timedelta(days=7)


def touch_sessions(touches: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """Sessions of each contact: (contact_id, session_start, session_end, touches, channels, last_channel).

    A touch belongs to the session of the one before if it follows by `gap` or less. `touches` has one row per touch.
    They are first summed up by stretches of time as long as the gap, within which no session can end, so that the
    touches of a very busy contact are never ordered in one task.
    """
    width = gap // _dt.timedelta(microseconds=1)
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {TS})")
    channel = text.channel_code("channel")
    stretches = (touches.groupBy("contact_id", F.floor(micros / width).alias("stretch"))
                 .agg(F.min(TS).alias("first"), F.max(TS).alias("last"), F.min(micros).alias("begins"),
                      F.max(micros).alias("ends"), F.count("*").alias("touches"),
                      F.bit_or(F.pow(F.lit(2), channel).cast("int")).alias("channels"),  # one bit for each
                      F.max(touch_key()).alias("key"), F.max_by(channel, touch_key()).alias("channel")))
    contact = Window.partitionBy("contact_id").orderBy("stretch")
    pause = F.col("begins") - F.lag("ends").over(contact)
    numbered = stretches.withColumn("opens", F.coalesce(pause > width, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("opens").over(contact))
    return (numbered.groupBy("contact_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("touches").alias("touches"), F.bit_count(F.bit_or("channels")).cast("long").alias("channels"),
                 text.channel_name(F.max_by("channel", "key")).alias("last_channel")).drop("session"))
