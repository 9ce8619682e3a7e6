"""Table writers that stay correct when a job or a micro-batch is replayed,
without ever deleting what an earlier run wrote.

* `commit_once` writes a folder's content as one attempt and then a
  `_COMMITTED` marker naming it; a folder that is already committed is left
  alone, so a replayed micro-batch or a rerun on the same input adds nothing.
  Readers take only the committed attempt.
* `write_version` writes a whole table as a new version next to the old
  ones; readers take the newest complete version.
* `replace_keys` and `upsert_latest` merge new rows into the newest version
  (replacing rows with the same keys, or keeping the row with the largest
  order value per key) and write the result as the next version.

Old versions and uncommitted attempts are left in place for the operator to
expire; nothing here removes files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
COMMITTED = "_COMMITTED"
ATTEMPT_PREFIX = "attempt-"
VERSION_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system path names."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def _read_text_file(spark: SparkSession, path: str) -> str:
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def _fresh_name(prefix: str) -> str:
    """Sortable by creation time, unique across writers."""
    return f"{prefix}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _writer(df: DataFrame, fmt: str, partition_by: Sequence[str] | None, options: dict):
    writer = df.write.format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """Full path of the committed attempt under path, or None."""
    marker = f"{path}/{COMMITTED}"
    if not path_exists(spark, marker):
        return None
    return f"{path}/{_read_text_file(spark, marker).strip()}"


def commit_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                **options) -> bool:
    """Write df under path unless path is already committed. Returns whether it wrote.

    The data goes to a fresh attempt folder; the marker is created only
    after the write succeeded and never replaces an existing marker.
    """
    spark = df.sparkSession
    if committed_attempt(spark, path) is not None:
        return False
    name = _fresh_name(ATTEMPT_PREFIX)
    _writer(df, fmt, partition_by, options).save(f"{path}/{name}")
    hpath, fs = _fs(spark, f"{path}/{COMMITTED}")
    try:
        out = fs.create(hpath, False)
    except Exception:  # another writer committed the same folder first; its attempt stands
        return False
    try:
        out.write(name.encode("utf-8"))
    finally:
        out.close()
    return True


def write_batch(path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                **options) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function committing each batch once under path/batch_id=N."""

    def write(df: DataFrame, batch_id: int) -> None:
        commit_once(df, f"{path}/{BATCH_COL}={batch_id}", fmt, partition_by, **options)

    return write


def committed_paths(spark: SparkSession, path: str) -> list[str]:
    """The committed attempt of every batch_id=N (or other) folder under path."""
    out = []
    for child in _children(spark, path):
        attempt = committed_attempt(spark, f"{path}/{child}")
        if attempt is not None:
            out.append(attempt)
    return out


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Everything committed by `write_batch` under path (without a batch column)."""
    paths = committed_paths(spark, path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"nothing committed under {path}")
        return spark.createDataFrame([], schema)
    return reader.load(paths)


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in _children(spark, path)
            if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{path}/{name}/_SUCCESS")]


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                  **options) -> str:
    """Write df as the newest version of the table at path; returns the version's folder."""
    target = f"{path}/{_fresh_name(VERSION_PREFIX)}"
    _writer(df, fmt, partition_by, options).save(target)
    return target


def read_latest(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of a versioned table, or None when there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{versions[-1]}")


def replace_keys(df: DataFrame, path: str, key_cols: Sequence[str],
                 partition_by: Sequence[str] | None = None) -> str:
    """New version of the table at path: its rows whose keys df lacks, plus df.

    A rerun that recomputes some keys replaces exactly those rows and never
    duplicates them.
    """
    spark = df.sparkSession
    current = read_latest(spark, path)
    merged = df
    if current is not None:
        kept = current.join(df.select(*key_cols).distinct(), list(key_cols), "left_anti")
        merged = df.unionByName(kept.select(*df.columns))
    return write_version(merged, path, partition_by=partition_by)


def upsert_latest(updates: DataFrame, path: str, keys: Sequence[str], order_col: str) -> str:
    """New version keeping, per key, the row with the largest order_col among the table and updates.

    Merging the same updates again leaves the content unchanged, and a row
    never replaces one with a larger order_col.
    """
    spark = updates.sparkSession
    current = read_latest(spark, path, updates.schema)
    merged = updates if current is None else current.select(*updates.columns).unionByName(updates)
    cols = [c for c in updates.columns if c not in keys]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col))
    table = merged.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    return write_version(table.select(*updates.columns), path)
