"""Calendar helpers for month, quarter and week keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def month_key(d: Column | str) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return F.date_format(_c(d), "yyyy-MM")


def quarter_key(d: Column | str) -> Column:
    """'yyyy-Qn' text of a date."""
    d = _c(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def month_start(key: Column | str) -> Column:
    """First day of the month named by a 'yyyy-MM' key."""
    return F.to_date(F.concat(_c(key), F.lit("-01")))


def months_between_keys(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from month key `earlier` to month key `later`."""
    return F.months_between(month_start(later), month_start(earlier)).cast("int")


def week_monday(d: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", _c(d)).cast("date")
