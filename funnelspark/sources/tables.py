"""Reading the CRM tables.

Every table is read lazily with its declared schema, so Catalyst prunes columns and pushes filters into
the Parquet scan of each analysis. Files whose columns do not cover the required ones fail fast.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from funnelspark.sources import schemas


class MissingColumnsError(ValueError):
    """A stored table lacks columns an analysis needs."""


def require_columns(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Return `df` unchanged, or raise when it lacks any of the required columns of `table`."""
    needed = columns if columns is not None else schemas.REQUIRED[table]
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks required columns {missing}")
    return df


def table_path(base: str, name: str) -> str:
    """Location of table `name` under folder `base` (`name.parquet`, file or folder)."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one CRM table under `base` with its declared schema.

    The stored file schema is checked first so that a missing required column is reported by name
    instead of surfacing as an all-NULL column.
    """
    path = table_path(base, name) if fmt == "parquet" else os.path.join(base, name)
    declared = schemas.SCHEMAS[name]
    if fmt == "parquet":
        stored = require_columns(spark.read.parquet(path), name)
        present = set(stored.columns)
        # Casts to the declared types are no-ops when the file already has them; absent optional
        # columns are left out rather than invented.
        return stored.select([stored[f.name].cast(f.dataType).alias(f.name)
                              for f in declared.fields if f.name in present])
    df = spark.read.schema(declared).option("header", True).format(fmt).load(path)
    return require_columns(df, name)


@dataclass
class CrmTables:
    """The six CRM tables under one folder, each read on first use."""

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.fmt)
        return self._cache[name]


def load_tables(spark: SparkSession, base: str, fmt: str = "parquet") -> CrmTables:
    """The CRM tables stored under folder `base`."""
    return CrmTables(spark, base, fmt)
