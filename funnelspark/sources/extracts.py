"""CSV sinks: dashboard extracts, report sections, and reading extracts back for profiling.

Executors write the files; each output is a folder of CSV parts with a header. Row counts are read
back from the written files rather than by recomputing the analysis.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.operators import cohorts, executive, funnel, reports, revenue, velocity
from funnelspark.sources import parallel


log = logging.getLogger(__name__)


class ExtractError(RuntimeError):
    """Some extracts failed; `report` holds every extract's outcome."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def write_csv(df: DataFrame, folder: str) -> int:
    """Write `df` as CSV with a header, replacing `folder`; return the data rows written."""
    df.write.mode("overwrite").option("header", True).csv(folder)
    return df.sparkSession.read.option("header", True).option("multiLine", True).csv(folder).count()


def extract_builders(tables, as_of: _dt.date = settings.DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The eight dashboard extracts, each built on demand."""
    c, o, t = tables.contacts, tables.opportunities, tables.touchpoints
    return {
        "funnel_summary": lambda: funnel.funnel_summary(c),
        "attribution_by_channel": lambda: revenue.channel_model_roas(c, o, t, as_of),
        "attribution_by_campaign": lambda: revenue.campaign_revenue(c, o, t, tables.campaigns),
        "lead_velocity_trending": lambda: velocity.lead_velocity_rate(c),
        "cohort_conversion_matrix": lambda: cohorts.acquisition_cohorts(c),
        "stage_duration_distribution": lambda: funnel.stage_duration_histogram(c),
        "executive_kpis": lambda: executive.kpi_cards(c, o),
        "segment_performance": lambda: executive.segment_performance(tables.accounts, c, o),
    }


def export_extracts(tables, output: str, as_of: _dt.date = settings.DEFAULT_AS_OF,
                    strict: bool = True, max_parallel: int = parallel.DEFAULT_PARALLEL_JOBS) -> DataFrame:
    """Write each extract to `output/<name>`; a failure does not stop the others.

    The extracts are independent, so up to `max_parallel` of them are written at once. Returns
    (extract, rows, status). With `strict`, raises `ExtractError` after trying all extracts when any
    failed.
    """
    spark: SparkSession = tables.spark
    base = output.rstrip("/")
    tasks = {name: (lambda name=name, build=build: write_csv(build(), f"{base}/{name}"))
             for name, build in extract_builders(tables, as_of).items()}
    results = parallel.run_all(tasks, max_parallel)
    for name, result in results.items():
        if isinstance(result, BaseException):
            log.error("extract %s failed", name, exc_info=result)
    outcomes = [(name, 0, "failed") if isinstance(rows, BaseException) else (name, rows, "ok")
                for name, rows in results.items()]
    report = spark.createDataFrame(outcomes, "extract string, rows bigint, status string")
    if strict and any(s == "failed" for _, _, s in outcomes):
        raise ExtractError("some extracts failed", report)
    return report


def report_writes(sections: dict, output: str, report: str) -> dict[str, Callable[[], tuple[str, str, int]]]:
    """One write per (frame, keys) section as `output/report_<report>_<section>`.

    Each returned callable writes one section and gives (report, section, rows).
    """
    base = output.rstrip("/")
    return {f"{report}.{section}":
            (lambda df=df, section=section: (report, section, write_csv(df, f"{base}/report_{report}_{section}")))
            for section, (df, _keys) in sections.items()}


def write_refresh_record(spark: SparkSession, output: str, report: str, refreshed_at: _dt.datetime) -> None:
    """Record when `report` was refreshed, as `output/report_<report>_refresh`; written after its sections."""
    (spark.createDataFrame([(report, refreshed_at)], "report string, refreshed_at timestamp_ntz")
     .write.mode("overwrite").option("header", True).csv(f"{output.rstrip('/')}/report_{report}_refresh"))


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def write_report(sections: dict, output: str, report: str,
                 refreshed_at: _dt.datetime | None = None,
                 max_parallel: int = parallel.DEFAULT_PARALLEL_JOBS) -> list[tuple[str, str, int]]:
    """Write each (frame, keys) section as `output/report_<report>_<section>`, then a refresh record.

    The sections are independent and run up to `max_parallel` at once. Returns (report, section, rows)
    for every section written.
    """
    done = list(parallel.run_all_or_raise(report_writes(sections, output, report), max_parallel).values())
    if sections:
        spark = next(iter(sections.values()))[0].sparkSession
        write_refresh_record(spark, output, report, refreshed_at or _now())
    return done


def export_reports(tables, output: str, as_of: _dt.date = settings.DEFAULT_AS_OF,
                   max_parallel: int = parallel.DEFAULT_PARALLEL_JOBS) -> DataFrame:
    """Write every section of the daily, weekly and monthly reports; one row per written file.

    All sections of the three reports are independent writes and run up to `max_parallel` at once;
    each report's refresh record is written once all sections are.
    """
    c, o, t = tables.contacts, tables.opportunities, tables.touchpoints
    spark = tables.spark
    writes = {}
    writes.update(report_writes(reports.daily_report(c, o, as_of), output, "daily"))
    writes.update(report_writes(reports.weekly_report(c, o, t, tables.campaigns, as_of), output, "weekly"))
    writes.update(report_writes(reports.monthly_report(c, o, t), output, "monthly"))
    written = list(parallel.run_all_or_raise(writes, max_parallel).values())
    refreshed_at = _now()
    parallel.run_all_or_raise(
        {r: (lambda r=r: write_refresh_record(spark, output, r, refreshed_at))
         for r in dict.fromkeys(report for report, _, _ in written)}, max_parallel)
    return spark.createDataFrame(written, "report string, section string, rows bigint")


EXTRACT_NAMES = ("funnel_summary", "attribution_by_channel", "attribution_by_campaign", "lead_velocity_trending",
                 "cohort_conversion_matrix", "stage_duration_distribution", "executive_kpis",
                 "segment_performance")


def extract_profile(spark: SparkSession, folder: str, names=EXTRACT_NAMES,
                    max_parallel: int = parallel.DEFAULT_PARALLEL_JOBS) -> DataFrame:
    """Profile the extracts under `folder`: per numeric column, rows, columns, mean and max (whole units).

    Files are read as text; a column is numeric when every non-empty value parses as a number. Each
    extract is profiled by one aggregate over its files. Opening an extract reads its header line in
    a small job, so the extracts are opened up to `max_parallel` at once.
    """
    base = folder.rstrip("/")
    opened = parallel.run_all_or_raise(
        {name: (lambda name=name: spark.read.option("header", True).option("multiLine", True).csv(f"{base}/{name}")) for name in names},
        max_parallel)
    parts = []
    for name, df in opened.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            v = F.trim(F.col(f"`{c}`"))
            filled = v.isNotNull() & (v != "")
            num = F.expr(f"try_cast(trim(`{c}`) as double)")
            aggs += [F.sum(F.when(filled, 1).otherwise(0)).alias(f"_f{i}"),
                     F.sum(F.when(filled & num.isNotNull(), 1).otherwise(0)).alias(f"_p{i}"),
                     F.avg(F.when(filled, num)).alias(f"_m{i}"), F.max(F.when(filled, num)).alias(f"_x{i}")]
        stats = df.agg(*aggs)
        long = stats.select("_rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("_filled"),
                     F.col(f"_p{i}").alias("_parsed"), F.col(f"_m{i}").alias("mean"), F.col(f"_x{i}").alias("max"))
            for i, c in enumerate(cols)])))
        parts.append(long.filter((F.col("_parsed") == F.col("_filled")) & (F.col("_filled") > 0)).select(
            F.lit(name).alias("extract"), "column_name", F.col("_rows").cast("long").alias("n_rows"),
            F.lit(len(cols)).cast("long").alias("n_cols"), F.round("mean", 0).alias("mean"),
            F.round("max", 0).alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
