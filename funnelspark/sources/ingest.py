"""Ingest the raw CRM tables into conformed tables, quarantining rows that break the data model.

Every table is read with its declared schema and checked for required columns before anything is
written. Contacts are validated first and written; opportunities and touches are then checked against
the *written* contact ids, so the contact validation runs once and its lineage is cut. Outputs are
replaced on every run, so re-running on the same input writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.operators import prepare
from funnelspark.session import scratch_folder
from funnelspark.sources import parallel
from funnelspark.sources.tables import read_table

INGESTED = ("campaigns", "accounts", "contacts", "opportunities", "touchpoints")
MILESTONE_ORDER = ("created_date", "mql_date", "sql_date", "sal_date", "opportunity_date", "closed_date")


def milestones_in_order() -> F.Column:
    """True when every set milestone follows a set, not-later previous milestone."""
    ok = F.lit(True)
    for prev, cur in zip(MILESTONE_ORDER, MILESTONE_ORDER[1:]):
        c, p = F.col(cur), F.col(prev)
        ok = ok & (c.isNull() | (p.isNotNull() & (p <= c)))
    return ok & F.col("created_date").isNotNull()


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def ingest_conformed_tables(spark: SparkSession, source: str, output: str,
                            max_parallel: int = parallel.DEFAULT_PARALLEL_JOBS) -> DataFrame:
    """Write `output/conformed/<table>` and `output/quarantine/<table>`; report counts per table.

    Runs in two phases of independent writes, each up to `max_parallel` at once: the dimensions and
    the split contacts first, then deals and touches checked against the written contact ids.
    """
    # Touches are de-duplicated once, before they are split.
    touches_path = scratch_folder(spark, "distinct_touches")
    tables = {name: read_table(spark, source, name) for name in INGESTED}  # fails before any write
    out = output.rstrip("/")
    contacts = tables["contacts"]
    ok = milestones_in_order()
    first = parallel.run_all_or_raise({
        **{f"read.{name}": (lambda df=tables[name]: df.count()) for name in INGESTED},
        "campaigns": lambda: _write(tables["campaigns"], f"{out}/conformed/campaigns"),
        "accounts": lambda: _write(tables["accounts"], f"{out}/conformed/accounts"),
        "contacts": lambda: _write(contacts.filter(ok), f"{out}/conformed/contacts"),
        "distinct": lambda: prepare.distinct_touches(tables["touchpoints"]).write.parquet(touches_path),
        "contacts.bad": lambda: _write(contacts.filter(~ok).withColumn("reason", F.lit("milestones out of order")),
                                       f"{out}/quarantine/contacts"),
    }, max_parallel)
    kept_ids = spark.read.parquet(f"{out}/conformed/contacts").select("contact_id")

    opps = tables["opportunities"]
    ids = kept_ids.withColumnRenamed("contact_id", "primary_contact_id")
    distinct = spark.read.schema(tables["touchpoints"].schema).parquet(touches_path)
    second = parallel.run_all_or_raise({
        "opportunities": lambda: _write(opps.join(ids, "primary_contact_id", "left_semi"),
                                        f"{out}/conformed/opportunities"),
        "opportunities.bad": lambda: _write(opps.join(ids, "primary_contact_id", "left_anti")
                                            .withColumn("reason", F.lit("primary contact not kept")),
                                            f"{out}/quarantine/opportunities"),
        "touchpoints": lambda: _write(distinct.join(kept_ids, "contact_id", "left_semi"),
                                      f"{out}/conformed/touchpoints"),
        "touchpoints.bad": lambda: _write(distinct.join(kept_ids, "contact_id", "left_anti")
                                          .withColumn("reason", F.lit("contact not kept")),
                                          f"{out}/quarantine/touchpoints"),
    }, max_parallel)
    done = {**first, **second}
    report = [(name, done[f"read.{name}"], done[name], done.get(f"{name}.bad", 0)) for name in INGESTED]
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, "
                                         "rows_quarantined bigint")
