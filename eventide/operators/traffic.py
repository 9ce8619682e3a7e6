"""Page-view traffic: the view filter, hourly totals, salting, distinct visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.eventtime import event_ts, tumbling_end_ms

PAGE_VIEW = "pv"


def is_page_view(behavior: str | Column = "behavior") -> Column:
    """Exactly 'pv': case and white space matter, null is not a view.

    A plain equality (null for a null behaviour, which filters and count_if
    treat as false) so that Parquet scans get it as a pushed filter.
    """
    c = F.col(behavior) if isinstance(behavior, str) else behavior
    return c == F.lit(PAGE_VIEW)


def page_view_events(events: DataFrame, time_col: str = "epoch_s") -> DataFrame:
    """View rows only, every column kept, plus `ts` from epoch seconds."""
    return events.filter(is_page_view()).withColumn("ts", event_ts(time_col))


def salt(buckets: int, *cols: str | Column) -> Column:
    """A repeatable salt in [0, buckets) from the row's own values."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


def salted_hourly_partials(views: DataFrame, buckets: int = 16, time_col: str = "epoch_s",
                           size_s: int = 3600) -> DataFrame:
    """First stage of a two-stage global count: views per (hour, salt).

    Spark already combines partial counts before its shuffle, so this stage is
    only needed where a downstream system wants the spread-out partials.
    """
    row_salt = salt(buckets, *views.columns)
    return (views.groupBy(tumbling_end_ms(time_col, size_s).alias("window_end_ms"),
                          row_salt.alias("salt"))
            .agg(F.count(F.lit(1)).alias("views")))


def total_salted_partials(partials: DataFrame) -> DataFrame:
    """Second stage: one total per window from its salted partial counts."""
    return partials.groupBy("window_end_ms").agg(F.sum("views").alias("views"))


def hourly_totals(views: DataFrame, time_col: str = "epoch_s", size_s: int = 3600) -> DataFrame:
    """Views per tumbling hour; each hour stands alone."""
    return (views.groupBy(tumbling_end_ms(time_col, size_s).alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("views")))


def hourly_distinct_users(views: DataFrame, user_col: str = "user_id", time_col: str = "epoch_s",
                          size_s: int = 3600) -> DataFrame:
    """Exact distinct users per hour (de-duplicated per (hour, user) map-side)."""
    return (views.groupBy(tumbling_end_ms(time_col, size_s).alias("window_end_ms"))
            .agg(F.count_distinct(F.col(user_col)).alias("visitors")))


def hourly_distinct_users_sketch(views: DataFrame, user_col: str = "user_id",
                                 time_col: str = "epoch_s", size_s: int = 3600,
                                 rsd: float = 0.005) -> DataFrame:
    """Approximate distinct users per hour in a fixed-size sketch per hour.

    The estimate depends only on the set of users: repeated rows, another order
    or another partitioning do not change it.
    """
    return (views.groupBy(tumbling_end_ms(time_col, size_s).alias("window_end_ms"))
            .agg(F.approx_count_distinct(F.col(user_col), rsd).alias("visitors")))

