"""Connected components: of the links inside one block of rows, and of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from funnelspark.llm.common import written


def join_groups(low: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of nodes linked i-j. `low[n]` is the smallest node of n's group, before and after."""
    i, j = low[i], low[j]
    while (apart := i != j).any():
        i, j = i[apart], j[apart]
        np.minimum.at(low, np.maximum(i, j), np.minimum(i, j))
        while (low[low] != low).any():
            low = low[low]
        i, j = low[i], low[j]
    return low


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long); component is the smallest node reachable.

    Alternates the large-star and small-star steps, which turn each component into a star around its
    smallest node in about log(n) rounds, whatever the component's shape. Nodes with very many neighbours are
    aggregated before the shuffle, and the join partitions they fill are split by adaptive execution. Links
    with a null end, and links of a node to itself, are ignored; an empty table gives an empty result.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a is not null and b is not null and a != b").distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and now[0]:
        before = now
        both = stars.union(stars.select("b", "a"))
        lowest = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(nearest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(nearest))
        stars = written(small.distinct(), "links")
    centres = stars.select("b").distinct()
    return (stars.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
            .union(centres.select(F.col("b").alias("node"), F.col("b").alias("component"))))
