"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.session import scratch_folder, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long); component is the smallest node reachable.

    Alternates the large-star and small-star steps, which turn each component into a star around its smallest node in
    about log(n) rounds, whatever its shape. Nodes with very many neighbours are aggregated before the shuffle, and the
    join partitions they fill are split by adaptive execution. Each round is stored in the shared checkpoint folder.
    Links with a null end, and links of a node to itself, are ignored; an empty table gives an empty result.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        return stored(df, scratch_folder(spark, "links"))

    stars = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a is not null and b is not null and a != b").distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and now[0]:
        before = now
        both = stars.union(stars.select("b", "a"))
        lowest = kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(nearest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(nearest))
        stars = kept(small.distinct())
    centres = stars.select("b").distinct()
    return (stars.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
            .union(centres.select(F.col("b").alias("node"), F.col("b").alias("component"))))
