"""Each analysis with a SQL statement agrees with DuckDB running that statement over the same tables."""

import os

import pytest

from compare import compare_rows, duckdb_rows
from funnelspark import jobs
from funnelspark.operators import reference_sql

TABLE_SETS = ("sf0.001", "odd")


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_sql(spark, data_dir, table_set, name):
    base = os.path.join(data_dir, table_set)
    df = getattr(jobs, name)(spark, base)
    cols, rows = duckdb_rows(reference_sql.ALL[name], base)
    problems = compare_rows(df.columns, df.collect(), cols, rows)
    assert not problems, problems
