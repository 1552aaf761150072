"""Spark session settings and the shared folder for written tables.

Jobs that write tables, streaming checkpoints or lineage cuts place them under
the shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be set by the deployment (a distributed file system path); only a local
session without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "ordertally",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create or fetch a session tuned for these reports.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits the one dominant dealer account's partitions.
    Streaming state, which grows with the ledger, is kept in RocksDB, on disk.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is made and recorded in
    the session; a cluster session without the setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_DIRS.get(id(spark))
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
    value = tempfile.mkdtemp(prefix="ordertally-")
    spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd"))
    try:
        spark.conf.set(CHECKPOINT_CONF, value)
    except Exception:
        _LOCAL_DIRS[id(spark)] = value
    return value


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder unique to this call under the shared folder, for one job's output."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder: ``<shared folder>/rdd`` unless one is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_dir(spark), "rdd")
    sc.setCheckpointDir(folder)
    return folder
