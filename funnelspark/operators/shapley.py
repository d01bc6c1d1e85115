"""Channel credit by Shapley values: what each channel adds to the win rate of every mix of channels."""

from __future__ import annotations

from math import factorial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions import text
from funnelspark.operators import prepare


def shapley_values(contacts: np.ndarray, won: np.ndarray) -> np.ndarray:
    """Shapley value of each of n channels from the contacts, and the won ones, per set of channels they met.

    Sets are bit masks, so both arrays have 2^n entries. A set is worth the won share of the contacts who met no channel
    outside it, which takes sums over all subsets: one pass per channel adds the half without it to the half with it.
    """
    n = len(contacts).bit_length() - 1
    sums = np.array([contacts, won], float)
    for i in range(n):
        halves = sums.reshape(2, -1, 2, 1 << i)
        halves[:, :, 1] += halves[:, :, 0]
    worth = np.divide(sums[1], sums[0], out=np.zeros(1 << n), where=sums[0] > 0)
    sets = np.arange(1 << n)
    weight = np.array([factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)] + [0.0])
    without = [sets[sets >> i & 1 == 0] for i in range(n)]
    return np.array([(weight[np.bitwise_count(own)] * (worth[own | 1 << i] - worth[own])).sum()
                     for i, own in enumerate(without)])


def shapley_attribution(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """(channel, shapley_value, attributed_revenue) for every channel with a touch; empty where no touched lead is won.

    Each lead becomes the set of channels it met, so only one count per set reaches the driver: at most 2^11, whatever
    the number of leads. A value can be negative; values add up to the won share of all touched leads.
    """
    spark = contacts.sparkSession
    deals = prepare.won_deals(contacts, opportunities)
    bit = F.pow(F.lit(2), text.channel_code("channel")).cast("int")
    people = touchpoints.groupBy("contact_id").agg(F.bit_or(bit).alias("met"))
    amounts = deals.groupBy("contact_id").agg(F.sum("amount").alias("amount"))
    counts = people.join(amounts, "contact_id", "left").groupBy("met").agg(
        F.count("*").alias("contacts"), F.count("amount").alias("won"), F.sum("amount").alias("amount")).collect()
    names = [*settings.CHANNELS, "Unknown"]
    present = [i for i in range(len(names)) if any(r["met"] >> i & 1 for r in counts)]
    totals = np.zeros((2, 1 << len(present)))
    for r in counts:
        totals[:, sum(1 << k for k, i in enumerate(present) if r["met"] >> i & 1)] += r["contacts"], r["won"]
    rows = []
    if totals[1].any():
        values = shapley_values(*totals)
        revenue = sum(r["amount"] or 0.0 for r in counts)
        rows = [(names[i], float(v), float(v / values.sum() * revenue)) for i, v in zip(present, values)]
    return spark.createDataFrame(rows, "channel string, shapley_value double, attributed_revenue double")
