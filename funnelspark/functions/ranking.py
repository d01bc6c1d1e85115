"""Ranking that stays parallel: only the first k rows reach the task that ranks them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.session import stored


def top_k_ranked(df: DataFrame, k: int, rank_by: Column, tie_break: Sequence[Column],
                 name: str = "rank") -> DataFrame:
    """The first `k` rows by `rank_by` (descending) then `tie_break`, with `name` = rank() by `rank_by`.

    A row's rank is one plus the number of rows strictly ahead of it, and every such row is itself
    among the first k, so ranking the k rows alone gives the rank over the whole input. The top-k
    is a distributed take-ordered; only k rows reach the single-partition window.
    """
    top = df.orderBy(rank_by.desc(), *tie_break).limit(k)
    return (top.withColumn(name, F.rank().over(Window.orderBy(rank_by.desc())).cast("int"))
            .orderBy(rank_by.desc(), *tie_break))


def numbered(df: DataFrame, order: Sequence[Column], folder: str, name: str = "position") -> DataFrame:
    """`df` with each row's place, from 0, in the whole table's `order`, which should leave no ties.

    The rows are sorted in ranges stored in the new folder `folder`; a row's place is the number of rows in the ranges
    before its own plus its place there. So no task sees more than one range.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), folder)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_within", within).join(before, "_range")
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_within", "_before"))
