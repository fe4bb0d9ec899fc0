"""Session construction and the shared work folder.

Jobs that write tables, quarantine folders or streaming checkpoints put them
under the folder named by the session setting ``spark.checkpoint.dir``; on a
cluster that setting must name shared storage. Only when it is unset (a laptop
or a unit test) is a private temporary folder taken instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# Streaming state (windows, deduplication) kept in RocksDB on local disk rather
# than on the JVM heap, so that large window state spills instead of failing.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# With RocksDB: commit by changelog rather than full snapshots, and skip the
# read-before-write that only serves a row-count metric.
ROCKSDB_TUNING = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    STATE_STORE_CONF: ROCKSDB_STATE_STORE,
    **ROCKSDB_TUNING,
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job here relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    use_disk_state(spark)
    work_root(spark)
    return spark


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The choice is recorded in a query's checkpoint when it first starts.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
        for key, value in ROCKSDB_TUNING.items():
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, quarantine output and checkpoints.

    Read from ``spark.checkpoint.dir``. When the session has none, a private
    temporary folder is created and registered, which only suits local runs.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="marquee-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def working_partitions(spark: SparkSession) -> int:
    """Partitions for data a job keeps partitioned across many steps: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"
