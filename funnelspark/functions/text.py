"""Normalisation of the free-text category columns of the CRM tables.

Raw values arrive with stray case, surrounding blanks and spaces in place of underscores. Each helper
returns a Column expression (JVM-side, inside whole-stage codegen) that maps them to a canonical spelling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark import settings


def _match_key(col: Column, spaces_as_underscores: bool) -> Column:
    key = F.lower(F.trim(col))
    if spaces_as_underscores:
        key = F.translate(key, " ", "_")
    return key


def canonical(col: Column | str, vocabulary: Iterable[str], default: str | None,
              spaces_as_underscores: bool = True) -> Column:
    """Map `col` to the vocabulary word it matches ignoring case and blanks, else `default`."""
    col = F.col(col) if isinstance(col, str) else col
    key = _match_key(col, spaces_as_underscores)
    expr = None
    for word in vocabulary:
        target = word.lower()
        cond = key == F.lit(target)
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    return expr.otherwise(F.lit(default))


def channel(col: Column | str = "channel") -> Column:
    """Canonical channel name, or 'Unknown' for text that is not one of the ten channels."""
    return canonical(col, settings.CHANNELS, "Unknown")


def channel_code(col: Column | str = "channel") -> Column:
    """Position of the canonical channel in `settings.CHANNELS`, or its length for 'Unknown'."""
    col = F.col(col) if isinstance(col, str) else col
    key = _match_key(col, True)
    expr = None
    for i, word in enumerate(settings.CHANNELS):
        cond = key == F.lit(word.lower())
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(settings.CHANNELS)))


def channel_name(code: Column | str) -> Column:
    """Inverse of `channel_code`."""
    code = F.col(code) if isinstance(code, str) else code
    names = F.array(*[F.lit(w) for w in (*settings.CHANNELS, "Unknown")])
    return F.element_at(names, code + 1)


def lead_source(col: Column | str = "lead_source") -> Column:
    """Canonical lead source, or 'Unknown' for null or unrecognised text."""
    return canonical(col, settings.LEAD_SOURCES, "Unknown")


def status_key(col: Column | str = "lead_status") -> Column:
    """Lower-case trimmed status, the form statuses are compared in."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def status_is(col: Column | str, word: str) -> Column:
    """True when the status text equals `word` ignoring case and surrounding blanks (null-safe)."""
    return F.coalesce(status_key(col) == F.lit(word.lower()), F.lit(False))


def is_won_status(col: Column | str = "lead_status") -> Column:
    return status_is(col, "Closed_Won")


def folded(col: Column | str) -> Column:
    """Lower case without white space of any kind at the ends, the form in which names and emails are compared."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
