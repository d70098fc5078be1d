"""Session settings and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_with_tasks(module) -> None:
    """Serialise a module's functions by value when they are sent to Python workers.

    Modules holding Python code that runs inside tasks register themselves,
    so the workers need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(module)


def build_session(master: str = "local[*]", app_name: str = "tidepool",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    Times are interpreted in UTC, adaptive execution is on so that Spark
    coalesces small shuffles, splits skewed join partitions and turns joins
    into broadcasts only when a measured side is small.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tidepool-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def bucket_count(spark: SparkSession, requested: int | None = None) -> int:
    """Number of range buckets for ordered scans: the shuffle width unless given."""
    if requested:
        return int(requested)
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
