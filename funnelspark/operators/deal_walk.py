"""How the value of open deals changes from month to month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions import dates
from funnelspark.sources.deals import apply_deal_updates, current_deals

MOVES = ("added", "repriced", "won", "lost")


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def monthly_deal_walk(opportunities: DataFrame, deal_updates: DataFrame, last_month: _dt.date) -> DataFrame:
    """Value of open deals at each month's start and end, and what deals added, repriced, won and lost moved it.

    A deal's value in a month is the last amount set up to that month's end. Each deal keeps one amount per month with
    edits, so its history is bounded by the months, and gives one row for each move. Runs up to the month of
    `last_month`; closed deals without a close date stay open.
    """
    merged, _ = apply_deal_updates(opportunities.withColumn("first_amount", F.col("amount")), deal_updates)
    prices = (deal_updates.where("amount IS NOT NULL").groupBy("opportunity_id", _month("updated_at").alias("month"))
              .agg(F.max_by("amount", F.struct("updated_at", "update_id")).alias("amount"))
              .groupBy("opportunity_id").agg(F.array_sort(F.collect_list(F.struct("month", "amount"))).alias("prices")))
    enters = _month("created_date")
    leaves = F.when(F.col("stage").isin("Closed_Won", "Closed_Lost") & F.col("close_date").isNotNull(),
                    F.greatest(_month("close_date"), enters))
    deals = current_deals(merged).join(prices, "opportunity_id", "left").select(
        "stage", enters.alias("enters"), leaves.alias("leaves"),
        F.concat(F.array(F.struct(F.lit(None).cast("date").alias("month"),
                                  F.coalesce("first_amount", F.lit(0.0)).alias("amount"))),
                 F.coalesce("prices", F.array().cast("array<struct<month:date,amount:double>>"))).alias("prices"))

    def value(month: Column) -> Column:
        known = F.filter("prices", lambda p: p["month"].isNull() | (p["month"] <= month))
        return F.element_at(known, -1)["amount"]

    def move(kind: Column, month: Column, amount: Column) -> Column:
        return F.struct(kind.alias("kind"), month.alias("month"), amount.alias("value"))

    def reprice(price: Column, i: Column) -> Column:
        before = F.get(F.col("prices"), i - 1)["amount"]
        return move(F.lit("repriced"), price["month"], price["amount"] - before)

    still_open = F.coalesce(F.col("leaves"), F.lit(_dt.date.max))
    repriced = F.filter(F.transform("prices", reprice),
                        lambda m: (m["month"] > F.col("enters")) & (m["month"] <= still_open))
    closed = F.when(F.col("stage") == "Closed_Won", "won").otherwise("lost")
    moves = deals.select(F.inline(F.concat(
        F.array(move(F.lit("added"), F.col("enters"), value(F.col("enters"))),
                move(closed, F.col("leaves"), value(F.col("leaves")))), repriced)))
    sums = moves.where("month IS NOT NULL").groupBy("month").agg(
        *[F.sum(F.when(F.col("kind") == m, F.col("value")).otherwise(0.0)).alias(m) for m in MOVES])

    until = F.trunc(F.lit(last_month), "month")
    first = deals.agg(F.min("enters").alias("first")).where(F.col("first") <= until)
    months = first.select(F.explode(F.sequence("first", until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    walk = months.join(sums, "month", "left").fillna(0.0, list(MOVES))
    change = F.col("added") + F.col("repriced") - F.col("won") - F.col("lost")
    closing = F.sum(change).over(Window.orderBy("month"))  # one row per calendar month
    return (walk.withColumn("closing", closing)
            .select(dates.month_key("month").alias("month"), (F.col("closing") - change).alias("opening"), *MOVES,
                    "closing"))
