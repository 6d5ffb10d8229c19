"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for all timestamp text, adaptive execution,
# and variant parsing where a repeated JSON name keeps its last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session.

    Every topic reader calls this, so jobs started from any session parse and format alike.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Streaming state (record ids for dedupe, windows, per-key totals) grows with the data, so sessions
# built here keep it in RocksDB, off the JVM heap, and commit changelogs instead of snapshots.
# The provider is fixed per checkpoint when a query first starts.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Else every partition of the state reserves disk for its log, however few rows it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(master: str = "local[*]", app: str = "shopstream",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the jobs' settings; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**REQUIRED_CONF, **STATE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    This is the folder named by ``spark.checkpoint.dir``, or the one set on the context. Only a
    session with a local master may go without: it gets one temporary folder, since its executors
    run on this machine. On a cluster a missing folder is an error, not a machine-local default.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run of one job; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
