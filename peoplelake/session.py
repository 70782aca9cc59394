"""Spark session settings and shared storage locations.

The settings matter at scale: adaptive query execution re-plans joins with
measured sizes (turning a join with a small side into a broadcast only after
the side has been measured), splits skewed shuffle partitions, and coalesces
small ones. Shared storage for checkpoints and stored tables is always read
from the session; a machine-local folder is used only when Spark runs in
local mode and the setting is missing.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "peoplelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Whether tasks run in this process; the executors of a ``local-cluster`` have working folders of their own."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only a local-mode session without the setting gets a fresh
    folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="peoplelake-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def _looks_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given path.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_dir(spark)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored layer tables: the session's warehouse folder.

    Spark's default lies in the working folder of one machine. On a cluster that names no other,
    the tables go under the shared checkpoint folder.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    if not _is_local(spark) and os.path.normpath(root) == os.path.abspath("spark-warehouse"):
        return os.path.join(scratch_root(spark), "warehouse")
    return root.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for job-owned working data (stream logs, staging)."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), "peoplelake")
