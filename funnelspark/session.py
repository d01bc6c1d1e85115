"""Session settings and the shared folder that jobs write intermediate and output tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the analyses are designed for: adaptive execution re-plans joins at run time (a side that
# turns out small is broadcast, otherwise the shuffle join stays), coalesces small shuffle partitions
# and splits skewed join partitions, e.g. the accounts that hold many leads.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even where that costs an extra shuffle downstream: one hot account
    # or contact must not hold a whole join task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (the touch ids seen so far) lives in RocksDB on local disk rather than in the
    # executor heap, and each micro-batch checkpoints only the changed keys.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


MIB = 1024 * 1024


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * MIB, shuffle_expansion: float = 2.0,
                min_partitions: int = 8) -> dict[str, str]:
    """Scan and shuffle partition settings for `input_bytes` of stored (compressed) input.

    Scan splits and the adaptive advisory shuffle partition are `partition_bytes`, a size that fits a
    task's share of executor memory without spilling. The initial shuffle partition count allows for
    shuffled rows being `shuffle_expansion` times larger than the compressed input; adaptive execution
    then coalesces the partitions of stages that shuffle less (most of them, after partial aggregation),
    and splits skewed ones.
    """
    wanted = int(input_bytes * shuffle_expansion // partition_bytes) + 1
    partitions = max(min_partitions, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def stored_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under `paths`, from the file system's listing (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def size_for_tables(spark: SparkSession, tables_dir: str, names=("touchpoints", "contacts", "opportunities",
                                                                  "accounts", "campaigns", "deal_updates"),
                    **kwargs) -> dict[str, str]:
    """Apply `sizing_conf` for the CRM tables under `tables_dir` to the running session; return it."""
    from funnelspark.sources.tables import table_path

    conf = sizing_conf(stored_bytes(spark, *[table_path(tables_dir, n) for n in names]), **kwargs)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf


def build_session(master: str = "local[*]", app: str = "funnelspark", **conf: str) -> SparkSession:
    """A session with `RECOMMENDED_CONF` plus `conf` (keys with '.' given as '__')."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting must be present, since executors on any machine read what is written there.
    Only in local mode, where every task runs on this machine, is a fresh folder made when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelspark-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """`df` written once as Parquet to `folder`, which must not exist yet, and read back from there."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
