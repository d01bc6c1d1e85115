"""Channel sequences that recur in lead journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions import text
from funnelspark.functions.numeric import count_if, ratio
from funnelspark.operators import prepare
from funnelspark.session import stored


def channel_steps(touchpoints: DataFrame) -> DataFrame:
    """Every contact's path over channels: (contact_id, step, channel code), direct repeats of a channel merged.

    Steps count from 1. Touches are ordered within their day, and the days of a contact among themselves, so no task
    orders a whole journey.
    """
    within_day = Window.partitionBy("contact_id", "day").orderBy("key")
    touches = prepare.distinct_touches(touchpoints.select(prepare.TID, "contact_id", "channel", prepare.TS)).select(
        "contact_id", F.to_date(prepare.TS).alias("day"), prepare.touch_key().alias("key"),
        text.channel_code("channel").alias("channel"))
    changes = (touches.withColumn("previous", F.lag("channel").over(within_day))
               .where("previous is null or previous != channel")
               .select("contact_id", "day", "channel", F.row_number().over(within_day).alias("place")))
    by_day = Window.partitionBy("contact_id").orderBy("day")
    days = (changes.groupBy("contact_id", "day")
            .agg(F.count("*").alias("steps"), F.min_by("channel", "place").alias("first"),
                 F.max_by("channel", "place").alias("last"))
            # 1 where the day goes on with the channel on which the contact's last active day ended
            .withColumn("merged", F.coalesce(F.col("first") == F.lag("last").over(by_day), F.lit(False)).cast("int"))
            .withColumn("before", F.sum(F.col("steps") - F.col("merged")).over(by_day) - F.col("steps")))
    return (changes.join(days.select("contact_id", "day", "merged", "before"), ["contact_id", "day"])
            .where("place > merged").select("contact_id", (F.col("before") + F.col("place")).alias("step"), "channel"))


def journey_patterns(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame, folder: str,
                     min_percent: float = 1.0) -> DataFrame:
    """Channel sequences that at least `min_percent` % of all paths contain: (pattern, paths, won_paths, win_rate, lift).

    A pattern is found from the two that it consists of, less its last and less its first channel: both must be frequent
    themselves. So sequences grow by one channel per pass, for as long as any is frequent, and places that can start no
    frequent one are left out early. Each pass is stored under the new folder `folder`. The number of frequent patterns
    of one length is at most the mean path length times 100 / `min_percent`, however many leads there are.
    """
    spark = contacts.sparkSession
    winners = prepare.won_deals(contacts, opportunities).select("contact_id", F.lit(True).alias("won")).distinct()
    # A pattern is a text of one hexadecimal digit per channel.
    places = stored(channel_steps(touchpoints).join(winners, "contact_id", "left")
                    .select("contact_id", "step", F.coalesce("won", F.lit(False)).alias("won"),
                            F.lower(F.hex("channel")).alias("pattern")), f"{folder}/places-1")
    total, won = places.where("step = 1").agg(F.count("*"), count_if(F.col("won"))).first()
    found, length = [], 1
    while True:
        frequent = stored(places.select("contact_id", "won", "pattern").distinct().groupBy("pattern")
                          .agg(F.count("*").alias("paths"), count_if(F.col("won")).alias("won_paths"))
                          .where(F.col("paths") * 100 >= F.lit(float(min_percent)) * total), f"{folder}/patterns-{length}")
        if length > 1:
            found.append(f"{folder}/patterns-{length}")
        if frequent.isEmpty():
            break
        kept = places.join(frequent.select("pattern"), "pattern", "left_semi")
        following = kept.select("contact_id", (F.col("step") - 1).alias("step"), F.right("pattern", F.lit(1)).alias("next"))
        length += 1
        places = stored(kept.join(following, ["contact_id", "step"])
                        .select("contact_id", "step", "won", F.concat("pattern", "next").alias("pattern")),
                        f"{folder}/places-{length}")
    patterns = spark.read.schema(frequent.schema).parquet(*found) if found else frequent
    names = F.transform(F.split("pattern", ""), lambda digit: text.channel_name(F.conv(digit, 16, 10).cast("int")))
    rate = F.col("won_paths") / F.col("paths")
    return patterns.select(F.array_join(names, " > ").alias("pattern"), "paths", "won_paths", rate.alias("win_rate"),
                           ratio(rate, F.lit(won / total if total else 0.0)).alias("lift"))
