"""Intermediate tables of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path

SMALL_ROWS = 50_000
#: Bytes of rows that tasks exchange with Python at a time. Texts are long, so that a number of rows would not bound them.
BATCH_BYTES = 8 << 20
#: With this setting Spark removes a query's shuffle files when the query ends. Otherwise they stay until the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bounded_batches(spark: SparkSession) -> None:
    """Limit the batches of rows that tasks exchange with Python to BATCH_BYTES, unless the session has a limit of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the cluster's shared folder and read it again.

    This cuts the lineage: a lost executor costs no repeated work before this
    point, and the planner knows the table's true size. The shuffle files behind
    the table are removed at once, so that those of several steps never add up.
    """
    spark = df.sparkSession
    bounded_batches(spark)
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most `max_rows` rows; else joins shuffle it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def inner_name(df: DataFrame, base: str) -> str:
    """A column name that no column of the input has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    bounded_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
