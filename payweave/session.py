"""Session helpers: a local session for tests and tools, and the checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


# Keeps the state of streams on disk instead of in executor memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "payweave") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session yourself; the jobs only rely on ANSI mode
    (the Spark default), UTC session time and adaptive execution.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.driver.memory", os.environ.get("PAYWEAVE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there with ``DataFrame.checkpoint()`` so a
    lost executor recomputes at most one step. The folder must be on shared
    storage; the library never picks a machine-local one itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running iterative jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Output argument meaning "write into a fresh folder under the shared checkpoint folder".
AUTO = "auto"


def fresh_output_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/payweave-{kind}-{uuid.uuid4().hex[:12]}"


def resolve_output(spark: SparkSession, path: str | None, kind: str) -> str | None:
    """``AUTO`` becomes a fresh folder; ``None`` means do not write; any other path is used as given."""
    return fresh_output_dir(spark, kind) if path == AUTO else path
