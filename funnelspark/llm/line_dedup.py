"""Removal of lines that recur in many documents, with the line counts kept as levelled sorted runs.

A run is a table of (line_hash, n_docs) sorted by hash. Each batch of documents adds one run at level 0; when a
level holds `fanout` runs they are merged into one run of the next level, so n batches leave about log(n) runs
and each hash is rewritten about log(n) times. A batch is first anti-joined with the runs: lines that they show to be
frequent already need no further counting. Lines are known by the 64-bit hash of their key: the line without
blanks at its ends, A-Z in lower case.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from funnelspark.llm.common import BLANKS, ascii_lower
from funnelspark.session import scratch_folder

RUN_SCHEMA = "line_hash long, n_docs long"


def line_hashes(text: Column) -> Column:
    """A hash for each line of the text; null for lines whose key is empty."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda x: F.when(
        F.btrim(x, F.lit(BLANKS)) != "", F.xxhash64(F.btrim(x, F.lit(BLANKS)))))


@dataclass
class LineRuns:
    """The runs of one corpus under `folder`; `levels[k]` lists the live runs of level k.

    Lines found in `enough` documents are not counted any further; without it, all lines are counted to the end.
    Merged runs stay on storage until their owner removes the folder, so a failed merge loses nothing.
    """

    spark: SparkSession
    folder: str
    fanout: int = 4
    enough: int | None = None
    levels: list[list[str]] = field(default_factory=list)

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Count each line once per row of `docs` and store the counts as a run of level 0."""
        hashes = docs.select(F.explode(F.array_distinct(line_hashes(F.col(text_col)))).alias("line_hash"))
        counts = hashes.where("line_hash is not null").groupBy("line_hash").agg(F.count("*").alias("n_docs"))
        if self.enough and self.levels:
            counts = counts.join(self.frequent(self.enough), "line_hash", "left_anti")
        self._store(0, counts)

    def _store(self, level: int, counts: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex[:12]}"
        counts.sortWithinPartitions("line_hash").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self._sum(self.levels[level])
            self.levels[level] = []
            self._store(level + 1, merged)

    def _sum(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.schema(RUN_SCHEMA).parquet(*paths)
        return rows if len(paths) == 1 else rows.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def frequent(self, min_docs: int) -> DataFrame:
        """Hashes of the lines found in at least `min_docs` documents over all runs."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "line_hash long")
        return self._sum(paths).where(F.col("n_docs") >= min_docs).select("line_hash")


def drop_frequent_lines(docs: DataFrame, runs: LineRuns, min_docs: int, id_col: str = "doc_id",
                        text_col: str = "text", counts: bool = True) -> DataFrame:
    """`docs` without the text's frequent lines; with `counts` also n_lines (before) and n_dropped.

    Every row counts as a document, repeated rows too. Lines whose key is empty stay. A null text is one empty
    line and becomes an empty text. Rows with a null id are treated like any other. Other columns pass through
    under their own names; only with `counts` must n_lines and n_dropped not be among them.
    """
    lines = docs.select(F.col(id_col).alias("id"),
                        F.explode(F.array_distinct(line_hashes(F.col(text_col)))).alias("line_hash"))
    found = (lines.join(runs.frequent(min_docs), "line_hash", "left_semi")
             .groupBy("id").agg(F.collect_set("line_hash").alias("frequent")))
    rows = docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.struct(*[c for c in docs.columns if c != text_col]).alias("rest"))
    rows = rows.join(found, rows["own_id"].eqNullSafe(found["id"]), "left")
    kept = F.transform(
        F.filter(F.arrays_zip(F.split("text", "\n").alias("line"), line_hashes(F.col("text")).alias("hash")),
                 lambda x: ~F.coalesce(F.array_contains("frequent", x["hash"]), F.lit(False))),
        lambda x: x["line"])
    rows = rows.select("rest", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                       F.when(F.col("frequent").isNull(), F.split("text", "\n")).otherwise(kept).alias("kept"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("rest").getField(c).alias(c)
               for c in docs.columns]
    return rows.select(*columns, *(["n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped")]
                                   if counts else []))


def dedup_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, id_col: str = "doc_id",
                text_col: str = "text", counts: bool = True) -> DataFrame:
    """Add a whole corpus to new runs, in `batches` by document id, and drop its frequent lines.

    Each line's count covers all documents before any line is dropped; see `drop_frequent_lines` for odd rows.
    """
    runs = LineRuns(docs.sparkSession, scratch_folder(docs.sparkSession, "line-runs"), enough=min_docs)
    for k in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64(id_col), F.lit(batches)) == k), text_col)
    return drop_frequent_lines(docs, runs, min_docs, id_col, text_col, counts)
