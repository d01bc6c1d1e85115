"""Lasting shifts in daily volumes, told from weekly rhythm and chance."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions import text
from funnelspark.operators import prepare

WEEK = 7
COLUMNS = ("metric string, part string, changed_on date, daily_before double, daily_after double, change_pct double,"
           " deviations double")


def change_points(counts: np.ndarray, alpha: float = 0.01, weeks: int = 8) -> list[tuple[int, float]]:
    """(index, standard deviations) of every day on which a daily series leaves the course it was on.

    Before and after each day, a line is fitted through the means of `weeks` weeks. Where the two lines meet that day the
    series goes on as before, however it grows; where they do not, it has shifted. Whole weeks cancel each weekday's usual
    level. How far lines miss each other by chance is told from the series' own two-week means, and a shift must exceed
    what chance shows anywhere in the series with probability `alpha`. So no limit depends on a series' volume.
    Shifts in the first and last `weeks` weeks cannot be told yet, and in very large volumes growth that bends sharply
    within that time, as when a channel has only just begun, passes for a shift.
    """
    margin = weeks * WEEK
    days = np.arange(margin, len(counts) - margin + 1)
    if not len(days):
        return []
    scaled = 2 * np.sqrt(counts + 0.375)  # here chance varies alike at any level, by 1 if events are independent
    by_week = np.convolve(scaled, np.ones(WEEK) / WEEK, "valid")
    # Weights that turn weekly means into the value of their line on the day at which the weeks begin or end.
    weights = np.linalg.pinv(np.column_stack([np.ones(weeks), np.arange(weeks) + 0.5]))[0]
    steps = sum(w * (by_week[days + i * WEEK] - by_week[days - (i + 1) * WEEK]) for i, w in enumerate(weights))
    pairs = scaled[:len(scaled) // (2 * WEEK) * 2 * WEEK].reshape(-1, 2 * WEEK).mean(axis=1)
    noise = 1.4826 * np.median(np.abs(np.diff(pairs, 2))) * np.sqrt(2 * WEEK / 6)
    deviations = np.abs(steps) / (max(noise, 1.0) * np.sqrt(2 * (weights ** 2).sum() / WEEK))
    limit = NormalDist().inv_cdf(1 - alpha / 2 / len(days))
    found = []
    while deviations.max() > limit:
        best = int(deviations.argmax())
        found.append((int(days[best]), float(deviations[best])))
        deviations[max(best - margin, 0):best + margin] = 0  # days whose lines cross this shift
    return sorted(found)


def daily_volumes(contacts: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """(metric, part, day, n): new leads by source, won leads by source and touches by channel, and all of each."""
    won = text.is_won_status() & F.col("closed_date").isNotNull()
    events = [contacts.select(F.lit("leads").alias("metric"), text.lead_source().alias("part"),
                              F.col("created_date").alias("day")),
              contacts.where(won).select(F.lit("wins"), text.lead_source(), "closed_date"),
              prepare.distinct_touches(touchpoints.select(prepare.TID, "channel", prepare.TS))
              .select(F.lit("touches"), "channel", F.to_date(prepare.TS))]
    counts = [e.toDF("metric", "part", "day").groupBy("metric", "part", "day").agg(F.count("*").alias("n")) for e in events]
    parts = counts[0].union(counts[1]).union(counts[2])
    return parts.select("metric", F.explode(F.array("part", F.lit("all"))).alias("part"), "day", "n").groupBy(
        "metric", "part", "day").agg(F.sum("n").alias("n"))


def metric_change_points(contacts: DataFrame, touchpoints: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Lasting shifts of every series of `daily_volumes`, with the mean daily count in the four weeks before and after.

    Days without a count are zero, from the metric's first day to its last, so a channel that falls silent shows too.
    change_pct is null where there was nothing before. A series is one number per day, so it fits one task whatever the
    volume behind it.
    """
    volumes = daily_volumes(contacts, touchpoints)
    span = volumes.where("part = 'all'").groupBy("metric").agg(F.min("day").alias("first"), F.max("day").alias("last"))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        metric, part, first, last = series.iloc[0][["metric", "part", "first", "last"]]
        days = pd.date_range(first, last)
        counts = pd.Series(series["n"].to_numpy(float), pd.to_datetime(series["day"])).reindex(days, fill_value=0.0).to_numpy()
        rows = []
        for at, deviations in change_points(counts, alpha):
            before, after = counts[at - 4 * WEEK:at].mean(), counts[at:at + 4 * WEEK].mean()
            change = 100 * (after - before) / before if before else None
            rows.append((metric, part, days[at].date(), before, after, change, deviations))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(",")])

    return volumes.join(span, "metric").groupBy("metric", "part").applyInPandas(shifts, COLUMNS)
