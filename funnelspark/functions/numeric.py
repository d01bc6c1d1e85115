"""Arithmetic helpers: null-safe ratios, rounding and period growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str | float | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def rounded(x: Column | str, digits: int = 0) -> Column:
    """Round half away from zero to `digits` decimals, keeping a double."""
    return F.round(_c(x).cast("double"), digits)


def growth_pct(cur: Column | str, prev: Column | str) -> Column:
    """100 × (cur − prev) / prev, NULL when prev is NULL or 0."""
    c, p = _c(cur).cast("double"), _c(prev).cast("double")
    return F.when(p != 0, F.lit(100.0) * (c - p) / p)


def count_if(cond: Column) -> Column:
    """Number of rows where `cond` is true (NULL counts as false); 0 over no rows."""
    return F.count_if(cond)
