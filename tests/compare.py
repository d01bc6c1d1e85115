"""Helpers to compare a Spark result with the DuckDB statement of the same analysis."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("campaigns", "accounts", "contacts", "opportunities", "touchpoints", "deal_updates")


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        diff = abs(float(a) - float(b))
        scale = max(abs(float(a)), abs(float(b)))
        # Values rounded by two engines may differ by one unit in the last kept digit on exact halves.
        tol = max(1e-6 * scale, 1e-6)
        if diff <= tol:
            return True
        return float(a).is_integer() and float(b).is_integer() and diff <= 1.0 and scale >= 100
    return a == b


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{round(x, 3):.3f}") for x in row)


def compare_rows(spark_cols, spark_rows, duck_cols, duck_rows):
    """Return a list of problems (empty when the results agree as multisets of rows)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    for ra, rb in zip(a, b):
        for c, x, y in zip(spark_cols, ra, rb):
            if not _close(x, y):
                problems.append(f"{c}: {x!r} vs {y!r} in {ra} / {rb}")
                if len(problems) > 5:
                    return problems
    return problems
