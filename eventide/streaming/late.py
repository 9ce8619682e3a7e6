"""Rows that a live windowed count dropped because they came after their windows closed.

Such rows are dropped silently. Which ones is decided by the watermark of their
micro-batch or, in Spark's own windowed counts, of the one before, and Spark records every batch's watermark and files
in the checkpoint of the counting query. The report reads these records instead
of guessing, so it stays right across pauses, restarts and batches without
data, and however the live job happened to cut its input.

Spark keeps the records of its last 100 batches; run the report more often.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sinks.tables import commit_once, committed_attempt
from eventide.sources.behavior_log import parse_behavior_lines

#: Micro-batches that are reported at the same time. One alone has too few files to keep a cluster busy.
BATCHES_AT_ONCE = 8


def recorded_batches(spark: SparkSession, checkpoint: str, own_watermark: bool = True) -> DataFrame:
    """The batches of a file-reading query: batch_id, watermark_ms (below which its rows are late), files.

    Late is what lies below the watermark of the batch itself or, without
    `own_watermark`, of the batch before. A batch without new files, which only closes windows, has none.
    """
    record = F.split("value", "\n")
    logged = spark.read.text(f"{checkpoint}/offsets", wholetext=True).select(
        F.col("_metadata.file_name").cast("bigint").alias("batch_id"),
        F.get_json_object(record[1], "$.batchWatermarkMs").cast("bigint").alias("watermark"),
        F.get_json_object(record[2], "$.logOffset").cast("bigint").alias("upto"))
    in_order = Window.orderBy("batch_id")  # a hundred small records
    # before the first event Spark records a watermark of 0
    watermark = F.nullif("watermark", F.lit(0)) if own_watermark else F.lag("watermark").over(in_order)
    batches = logged.select("batch_id", "upto", watermark.alias("watermark_ms"), F.lag("upto", 1, -1).over(in_order).alias("after"))
    # the source's log is merged now and then, so a file may be listed twice
    listed = spark.read.text(f"{checkpoint}/sources/0").filter(F.col("value").startswith("{")).select(
        F.get_json_object("value", "$.path").alias("path"), F.get_json_object("value", "$.batchId").cast("bigint").alias("entry"))
    entries = F.explode_outer(F.when(F.col("upto") > F.col("after"), F.sequence(F.col("after") + 1, F.col("upto")))).alias("entry")
    return (batches.select("batch_id", "watermark_ms", entries).join(listed, "entry", "left").groupBy("batch_id")
            .agg(F.max("watermark_ms").alias("watermark_ms"), F.collect_set("path").alias("files")))


def late_rows(lines: DataFrame, watermark_ms: int, slide_ms: int = 300_000, windows: int = 12) -> DataFrame:
    """Valid lines that miss some of their sliding windows: those that end at or before the watermark.

    Output: line_no (where the lines have it), line, epoch_s, watermark_ms,
    windows_missed, and dropped (true when all windows were missed).
    """
    events = parse_behavior_lines(lines.withColumn("line", F.col("value")))
    t = F.unix_millis("ts")
    first_end = t - F.pmod(t, F.lit(slide_ms)) + slide_ms
    closed = F.least(F.lit(windows), F.floor((F.lit(watermark_ms) - first_end) / slide_ms) + 1).cast("int")
    numbered = [c for c in ("line_no",) if c in lines.columns]
    return (events.withColumn("windows_missed", closed).filter(F.col("windows_missed") > 0)
            .select(*numbered, "line", "epoch_s", F.lit(watermark_ms).cast("bigint").alias("watermark_ms"), "windows_missed",
                    (F.col("windows_missed") == windows).alias("dropped")))


def report_late_rows(spark: SparkSession, checkpoint: str, path: str, read: Callable[[list[str]], DataFrame],
                     slide_ms: int = 300_000, windows: int = 12, own_watermark: bool = True) -> int:
    """Report the late rows of all batches that are not reported yet, each once; returns how many batches were.

    `checkpoint` is that of the counting query, `read` loads files of its source
    as lines. Pass `own_watermark=False` for counts that Spark's windowed aggregate
    makes. Read the report with `sinks.tables.read_batches`.
    """
    def report(batch: Row) -> bool:
        target = f"{path}/batch_id={batch.batch_id}"
        if not batch.files or batch.watermark_ms is None or committed_attempt(spark, target) is not None:
            return False
        commit_once(late_rows(read(batch.files), batch.watermark_ms, slide_ms, windows), target)
        return True

    batches = recorded_batches(spark, checkpoint, own_watermark).orderBy("batch_id").collect()  # a hundred batches at most
    with ThreadPool(BATCHES_AT_ONCE) as pool:
        return sum(pool.map(inheritable_thread_target(spark)(report), batches, chunksize=1))
