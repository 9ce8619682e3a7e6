"""Top-N per group.

`row_number() <= n` over a partitioned window is planned by Spark as a
WindowGroupLimit: each task keeps only its n best rows per group before the
shuffle, so a group's size never reaches one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import expand_buckets, spread_counts, sums_of_buckets


def top_n(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group (no gaps, no shared ranks); rank is INT."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_n_sliding(df: DataFrame, key: str, n: int, size_s: int, slide_s: int, time_col: str = "epoch_s",
                  count_name: str = "views") -> DataFrame:
    """The n most frequent keys of each sliding window (ties by lower key): window_end_ms, rank, key, count.

    The n-th best count within one slide of a window is a count that n keys reach
    in the whole window. Keys below it are left out before the windows are ranked,
    which spares sorting nearly all of them.
    """
    buckets, tasks = spread_counts(df, [key], time_col, slide_s, "_n")
    counts = sums_of_buckets(buckets, [key], size_s, slide_s, "_n", count_name, tasks)
    reached = top_n(buckets, ["bucket"], [F.desc("_n")], n).filter(F.col("rank") == n).select("bucket", "_n")
    least = expand_buckets(reached, size_s, slide_s).groupBy("window_end_ms").agg(F.max("_n").alias("_least"))
    able = (counts.join(F.broadcast(least), "window_end_ms", "left")  # one row per window, whatever the number of keys
            .filter(F.col("_least").isNull() | (F.col(count_name) >= F.col("_least"))).drop("_least"))
    return (top_n(able, ["window_end_ms"], [F.desc(count_name), F.asc(key)], n)
            .select("window_end_ms", "rank", key, count_name))


def rank_changes(ranking: DataFrame, step_ms: int, window_col: str = "window_end_ms",
                 item_col: str = "item_id", rank_col: str = "rank") -> DataFrame:
    """Items entering or leaving a ranking from one window to the next.

    Each window's list is compared with the list one step earlier; a window
    with no list counts as empty. 'enter' rows carry the new rank, 'leave'
    rows the rank in the earlier list. The full outer join is keyed by
    (window, item), so it spreads evenly whatever the ranking size.
    """
    cur = ranking.select(window_col, item_col, F.col(rank_col).alias("_cur"))
    prev = ranking.select((F.col(window_col) + F.lit(step_ms)).alias(window_col), item_col,
                          F.col(rank_col).alias("_prev"))
    joined = cur.join(prev, [window_col, item_col], "full_outer")
    change = (F.when(F.col("_prev").isNull(), F.lit("enter"))
              .when(F.col("_cur").isNull(), F.lit("leave")))
    return (joined.withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select(window_col, item_col, "change",
                    F.coalesce("_cur", "_prev").alias(rank_col)))
