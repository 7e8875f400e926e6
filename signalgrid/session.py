"""Session settings and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
BATCH_BYTES = "4m"
# Keeps streaming state on disk instead of in executor memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "signalgrid", **conf: str) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, stream state on disk, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this library are UTC instants; the session must read them as such."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def limit_batches(spark: SparkSession) -> None:
    """From now on the session hands rows to Python in small batches.

    The default of 10,000 rows a batch, however long they are, is held several times over: by the
    executor, by Python and by what Python returns.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Every executor must be able to read what a job writes there, so a folder local to one
    machine is never chosen on a cluster. Only a local-mode session without the setting gets
    a folder of its own under the system's temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="signalgrid-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    run = run or uuid.uuid4().hex[:12]
    return os.path.join(shared_root(spark), "signalgrid", job, run)


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
