"""Session helpers: a local session for tests and command-line runs, and the
shared work folder used to cut lineage in iterative jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "contrail", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions,
    adaptive execution (which coalesces small partitions), UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", "16g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Keep collect/fold aggregations hash-based for many small groups
        # instead of falling back to a sort after 128 keys per task.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "100000")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when the
    session names none (tests and local runs)."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_KEY, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run. A
    local session that names none gets a new folder of its own."""
    base = checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local["):
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="contrail-"))
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: name a shared folder for the session before running {name}"
        )
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
