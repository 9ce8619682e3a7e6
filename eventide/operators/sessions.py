"""Activity sessions: runs of a key's events separated by less than a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scans import last_non_null


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_s: int,
                 measures: dict[str, Column], chunk_s: int = 86_400) -> DataFrame:
    """Sessions per key: a new session starts when more than gap_s passed since the key's previous event.

    measures are aggregate expressions summed per second first and then per
    session (for example counts of rows or of views). Output: keys,
    start_s, end_s and the measures. The ordered steps are chunked scans over
    (key, day), so one very active key is spread over many tasks, and a
    session running past midnight is carried across chunks.
    """
    keys = list(keys)
    per_s = df.groupBy(*keys, time_col).agg(*[m.alias(name) for name, m in measures.items()])
    per_s = per_s.withColumn("_t", F.col(time_col))
    prev = last_non_null(per_s, keys, time_col, ["_t"], include_current=False, suffix="_prev", chunk_size=chunk_s)
    starts = prev.withColumn("_start", F.when(F.col("_t_prev").isNull()
                                               | (F.col(time_col) - F.col("_t_prev") > gap_s), F.col(time_col)))
    runs = last_non_null(starts, keys, time_col, ["_start"], include_current=True, suffix="_run", chunk_size=chunk_s)
    return (runs.groupBy(*keys, F.col("_start_run").alias("start_s"))
            .agg(F.max(time_col).alias("end_s"), *[F.sum(name).cast("bigint").alias(name) for name in measures]))
