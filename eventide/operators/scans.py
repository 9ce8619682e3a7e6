"""Ordered scans that never put a whole key (or a whole table) in one task.

A running aggregate over an arrival order is split into chunks of the order
column (`order // chunk_size`). Each chunk is scanned by an ordinary window
partitioned by (keys, chunk); a one-row-per-chunk summary is scanned across
chunks to give each chunk the value carried in from everything before it.
A key holding a third of the data is thus spread over many tasks, and the
cross-chunk step only sees one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def chunk_of(order_col: str, chunk_size: int) -> Column:
    """The chunk's first value of the order column: an exact multiple of chunk_size.

    Kept in integer arithmetic, as arrival orders can exceed the 2^53 range
    that a double holds exactly.
    """
    c = F.col(order_col)
    return c - F.pmod(c, F.lit(chunk_size).cast("bigint"))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               keys: Sequence[str] = (), chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add out_col: the max of value_col over earlier rows (smaller order_col) of the same keys.

    Null for a key's first row. order_col must be unique within keys.
    """
    keys = list(keys)
    with_chunk = df.withColumn("_chunk", chunk_of(order_col, chunk_size))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = with_chunk.withColumn("_in", F.max(value_col).over(in_chunk))
    # Summarised from the windowed rows, which are already clustered by (keys, chunk).
    summary = scanned.groupBy(*keys, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", F.max("_chunk_max").over(across).alias("_carry"))
    return (scanned.join(carry, [*keys, "_chunk"], "left")
            .withColumn(out_col, F.greatest("_in", "_carry"))
            .drop("_chunk", "_in", "_carry"))


def previous_row(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str],
                 prefix: str = "prev_", chunk_size: int = DEFAULT_CHUNK, then: Sequence[str] = ()) -> DataFrame:
    """Add prefix+col for each col: its value on the key's previous row in order_col order.

    Equivalent to `lag` over (keys, order_col); null on a key's first row.
    Rows that tie in order_col are ordered by the columns `then`; together
    they must be unique within keys.
    """
    keys, cols, order = list(keys), list(cols), [order_col, *then]
    carried = [order_col, *[c for c in cols if c != order_col]]
    with_chunk = df.withColumn("_chunk", chunk_of(order_col, chunk_size))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    lagged = with_chunk.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carried])
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carried]), F.struct(*order))
    summary = lagged.groupBy(*keys, "_chunk").agg(last.alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carry = summary.select(*keys, "_chunk", F.lag("_last").over(across).alias("_carry"))
    first_in_chunk = F.col(f"_lag_{order_col}").isNull()
    out = lagged.join(carry, [*keys, "_chunk"], "left")
    out = out.select("*", *[
        F.when(first_in_chunk, F.col("_carry").getField(c)).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
        for c in carried if (c in cols)
    ])
    return out.drop("_chunk", "_carry", *[f"_lag_{c}" for c in carried])


def last_non_null(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str],
                  include_current: bool = True, suffix: str = "_filled",
                  chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add col+suffix: the last non-null value of col up to (or before) each row, per key.

    Forward fill over the order column. order_col must be unique within keys.
    """
    keys, cols = list(keys), list(cols)
    with_chunk = df.withColumn("_chunk", chunk_of(order_col, chunk_size))
    end = 0 if include_current else -1
    w = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    scanned = with_chunk.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_in_{c}") for c in cols])
    # The chunk's last non-null value of each column, then the latest one before each chunk.
    summary = scanned.groupBy(*keys, "_chunk").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_last_{c}")
        for c in cols
    ])
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", *[
        F.last(f"_last_{c}", ignorenulls=True).over(across).alias(f"_carry_{c}") for c in cols
    ])
    out = scanned.join(carry, [*keys, "_chunk"], "left")
    out = out.select("*", *[F.coalesce(f"_in_{c}", f"_carry_{c}").alias(c + suffix) for c in cols])
    return out.drop("_chunk", *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols])
