"""Counts per key in epoch-aligned sliding and tumbling windows (batch).

A sliding window of `size_s` that moves by `slide_s` covers size_s / slide_s
consecutive slide buckets. Rows are first counted per (bucket, key) - a
map-side combined aggregation that collapses hot keys before any shuffle.
Each bucket's count then enters a key's running total at one window and leaves
it window/slide windows later, so that tasks sort two small rows per bucket and
hold no row per window: those are only written out at the end.

Where there are more such counts than one task should sort, the rows are dealt
to a fixed number of tasks that grows with the counts. Adaptive execution merges
other partitions by their compressed bytes, which are few for very many counts;
this way a task's memory stays the same however long the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.eventtime import bucket_index, tumbling_end_ms


#: Counts per bucket and key that one task holds.
COUNTS_IN_TASK = 2_000_000


def _check_sizes(size_s: int, slide_s: int) -> int:
    if size_s <= 0 or slide_s <= 0 or size_s % slide_s:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_s // slide_s


def bucket_counts(df: DataFrame, keys: Sequence[str], time_col: str = "epoch_s",
                  slide_s: int = 300, count_name: str = "n",
                  weight: Column | None = None) -> DataFrame:
    """Rows (or summed weight) per (slide bucket, *keys); output has `bucket`."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (df.groupBy(bucket_index(time_col, slide_s).alias("bucket"), *keys)
            .agg(measure.alias(count_name)))


def spread_counts(df: DataFrame, keys: Sequence[str], time_col: str, slide_s: int, count_name: str) -> tuple[DataFrame, int | None]:
    """`bucket_counts` of a finite table, and how many tasks its counts need if one is not enough."""
    found = df.agg(F.approx_count_distinct(F.struct(bucket_index(time_col, slide_s), *keys))).first()[0]
    tasks = -(-found // COUNTS_IN_TASK)
    if tasks <= 1:
        return bucket_counts(df, keys, time_col, slide_s, count_name), None
    tasks = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    dealt = df.select(bucket_index(time_col, slide_s).alias("bucket"), *keys).repartition(tasks, "bucket", *keys)
    return dealt.groupBy("bucket", *keys).agg(F.count(F.lit(1)).alias(count_name)), tasks


def expand_buckets(buckets: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Attach every window end (ms) whose window contains each bucket."""
    k = _check_sizes(size_s, slide_s)
    end_bucket = F.explode(F.sequence(F.col("bucket") + 1, F.col("bucket") + k))
    rest = [c for c in buckets.columns if c != "bucket"]
    return (buckets.select(end_bucket.alias("end_bucket"), *rest)
            .select((F.col("end_bucket") * F.lit(slide_s * 1000)).alias("window_end_ms"), *rest))


def sliding_counts(df: DataFrame, keys: Sequence[str], time_col: str = "epoch_s",
                   size_s: int = 3600, slide_s: int = 300,
                   count_name: str = "n") -> DataFrame:
    """One row per (window_end_ms, *keys) with at least one row; count_name counts them."""
    _check_sizes(size_s, slide_s)
    buckets, tasks = spread_counts(df, keys, time_col, slide_s, "_n")
    return sums_of_buckets(buckets, keys, size_s, slide_s, "_n", count_name, tasks)


def sums_of_buckets(buckets: DataFrame, keys: Sequence[str], size_s: int, slide_s: int, n: str, sum_name: str, tasks: int | None = None) -> DataFrame:
    """The sums of column `n` (positive) per (window_end_ms, *keys), from one row per (bucket, *keys), made by `tasks` if given."""
    k = _check_sizes(size_s, slide_s)
    if tasks is not None:
        buckets = buckets.repartition(tasks, *keys)
    enters = F.struct((F.col("bucket") + 1).alias("end"), F.col(n).alias("n"))
    leaves = F.struct((F.col("bucket") + 1 + k).alias("end"), (-F.col(n)).alias("n"))
    changes = buckets.select(*keys, F.inline(F.array(enters, leaves)).alias("_end", "_change"))
    in_order = Window.partitionBy(*keys).orderBy("_end")
    totals = changes.select(*keys, "_end", F.sum("_change").over(in_order).alias(sum_name), F.lead("_end").over(in_order).alias("_next"))
    # a total holds until the next change; of changes at the same window only the last has windows left
    lasting = totals.filter((F.col(sum_name) > 0) & (F.col("_next") > F.col("_end")))
    end = F.explode(F.sequence(F.col("_end"), F.col("_next") - 1)).alias("_end")
    return lasting.select(end, *keys, sum_name).select((F.col("_end") * F.lit(slide_s * 1000)).alias("window_end_ms"), *keys, sum_name)


def tumbling_counts(df: DataFrame, keys: Sequence[str], time_col: str = "epoch_s",
                    size_s: int = 3600, count_name: str = "n") -> DataFrame:
    """One row per (window_end_ms, *keys) of tumbling windows of size_s."""
    return (df.groupBy(tumbling_end_ms(time_col, size_s).alias("window_end_ms"), *keys)
            .agg(F.count(F.lit(1)).alias(count_name)))
