"""Long form for multi-section results: one row per (section, row_key, metric, value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_SCHEMA = "section string, row_key string, metric string, value double"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
            T.BooleanType)


def to_long(df: DataFrame, section: str, keys: Sequence[str]) -> DataFrame:
    """Unpivot the numeric columns of `df`; row_key joins the key values with '|' ('' without keys).

    Text-only columns are left out; a NULL key value is written as 'null'.
    """
    keys = list(keys)
    metrics = [f.name for f in df.schema.fields
               if f.name not in keys and isinstance(f.dataType, _NUMERIC)]
    row_key = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
               if keys else F.lit(""))
    return df.select(
        F.lit(section).alias("section"), row_key.alias("row_key"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in metrics])))


def sections_to_long(sections: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Union of `to_long` over named (frame, keys) sections."""
    out = None
    for name, (df, keys) in sections.items():
        part = to_long(df, name, keys)
        out = part if out is None else out.unionByName(part)
    return out
