"""Live counts per key in sliding windows, each given out once, when event time passes its end.

A row belongs to every window that covers it, so state with a row per window and
key grows and is written many times over. Here each micro-batch is counted per
slide and key, and only these counts are kept, in one table per micro-batch, until
the last window that covers them has closed. Windows are summed up when they close.

The tables are committed once per micro-batch, so a job that stopped anywhere goes
on with the same counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import sums_of_buckets
from eventide.sinks.tables import BATCH_COL, committed_attempt, write_batch


def closing_windows(state_path: str, key: str, size_s: int, slide_s: int, delay: str, count_name: str,
                    use: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that calls `use` with the counts of the windows that each micro-batch closes.

    Its input has `bucket` (index of the slide), the key, `n` (what a row counts) and
    `seen` (event time). Rows with a null key or that count nothing only move event
    time. A window closes when the latest event time less `delay` reaches its end; rows
    of later micro-batches no longer count there. Counts have window_end_ms, key, count_name.
    """
    slide_ms = slide_s * 1000
    last_end = F.col("bucket") * slide_ms + size_s * 1000
    keep = write_batch(state_path)

    def kept(spark: SparkSession, batch_id: int) -> DataFrame:
        folder = committed_attempt(spark, f"{state_path}/{BATCH_COL}={batch_id}")
        if folder is None:
            raise FileNotFoundError(f"no counts of micro-batch {batch_id} under {state_path}: start with a new checkpoint")
        return spark.read.parquet(folder)

    def closed_until(counts: DataFrame) -> int | None:
        return counts.agg(F.unix_millis(F.max("seen") - F.expr(f"INTERVAL '{delay}'"))).first()[0]

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, None
        rows = batch.select("bucket", key, "n", "seen")
        if batch_id > 0:
            earlier = kept(spark, batch_id - 1)
            before = closed_until(earlier)
            rows = earlier.unionByName(rows)
        if before is not None:
            # the latest event time is among the rows that stay, as its own windows are open
            rows = rows.filter(last_end > before)
        keep(rows.groupBy("bucket", key).agg(F.sum("n").alias("n"), F.max("seen").alias("seen")), batch_id)
        counts = kept(spark, batch_id)
        now = closed_until(counts)
        counting = counts.filter(F.col(key).isNotNull() & (F.col("n") > 0) & ((F.col("bucket") + 1) * slide_ms <= now))
        end = F.col("window_end_ms")
        closing = sums_of_buckets(counting, [key], size_s, slide_s, "n", count_name).filter(end <= now)
        use(closing if before is None else closing.filter(end > before), batch_id)

    return run
