"""Session settings every job relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings these jobs are designed for.

    Adaptive execution re-plans joins and partition counts from measured
    stage sizes (it is what turns a join into a broadcast only when the side
    is small) and splits skewed join partitions; RocksDB keeps streaming
    state off the JVM heap, so large per-key state does not pressure GC.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def use_utc(spark: SparkSession) -> None:
    """Event times are epoch based; render and bucket them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Jobs never fall back to a machine-local folder: on a cluster that would
    lose state with the executor that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex}"


def ensure_reliable_checkpoints(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the session's shared checkpoint folder.

    A folder given as `spark.checkpoint.dir` when the context started is
    already in use; one set later on the session is applied here.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/datasets")
