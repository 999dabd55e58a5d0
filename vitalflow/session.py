"""Spark session helpers and the shared workspace where jobs write tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORKSPACE_SUBDIR = "vitalflow"


def build_session(master: str | None = None, app_name: str = "vitalflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partition counts, skewed join
    partitions and broadcast decisions are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # older clients or remote sessions
        return None


def workspace_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    Uses the cluster's checkpoint folder (shared storage); when the session
    names none, falls back to the session's warehouse folder.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    # One folder per application, so concurrent applications never write the same table path.
    return os.path.join(root, WORKSPACE_SUBDIR, spark.sparkContext.applicationId)


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the workspace for one job run."""
    return os.path.join(workspace_root(spark), "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Where one run writes a table: a new folder each time, so tables of earlier runs stay readable."""
    return os.path.join(new_run_dir(spark, parts[0]), *parts[1:])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging data), on any Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
