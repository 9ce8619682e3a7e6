"""Batch jobs over the raw comma-separated behaviour log (`behavior_lines`).

These are the end-to-end jobs: parse the text, set bad lines aside,
then count and rank. Each job is a function of (spark, tables_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scans import max_before
from eventide.operators.traffic import hourly_totals, is_page_view
from eventide.plans.shop import hot_items_of, item_views_sliding_of
from eventide.session import use_utc
from eventide.sinks.topic import topic_records
from eventide.sources.behavior_log import behavior_line_rejects as rejects_of
from eventide.sources.behavior_log import parse_behavior_lines
from eventide.sources.tables import read_table

DEFAULT_TOPIC = "testTopic"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "behavior_lines")


def _views(events: DataFrame) -> DataFrame:
    return events.filter(is_page_view()).select("item_id", "epoch_s")


def load_behavior_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as typed events: line_no, user_id, item_id, category_id, behavior, epoch_s, ts."""
    return parse_behavior_lines(_lines(spark, tables_dir))


def behavior_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines with line_no, value and the first failing reason."""
    return rejects_of(_lines(spark, tables_dir))


def hot_items_from_lines(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top-n viewed items per sliding hour, straight from the raw log."""
    return hot_items_of(_views(load_behavior_log(spark, tables_dir)), n)


def page_views_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-wide views per hour, straight from the raw log."""
    return hourly_totals(_views(load_behavior_log(spark, tables_dir)))


def labeled_stages_of(events: DataFrame, n: int = 5) -> DataFrame:
    """The hot-items job's three stages as (stage, JSON record) rows."""
    views = _views(events)
    counts = item_views_sliding_of(views)
    ranking = hot_items_of(views, n)

    def labeled(stage: str, df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(F.lit(stage).alias("stage"), F.to_json(F.struct(*cols)).alias("record"))

    return (labeled("events", events, ["user_id", "item_id", "category_id", "behavior", "epoch_s"])
            .unionByName(labeled("counts", counts, ["window_end_ms", "item_id", "views"]))
            .unionByName(labeled("rankings", ranking, ["window_end_ms", "rank", "item_id", "views"])))


def labeled_stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of the parsed events, window counts and rankings, labelled by stage."""
    return labeled_stages_of(load_behavior_log(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose time is below the largest time of earlier valid lines.

    The running maximum is a chunked scan over line_no, so the log is never
    funnelled through a single task.
    """
    events = load_behavior_log(spark, tables_dir).select("line_no", "epoch_s")
    seen = max_before(events, "line_no", "epoch_s", "seen")
    return (seen.filter(F.col("epoch_s") < F.col("seen"))
            .select("line_no", "epoch_s", (F.col("seen") - F.col("epoch_s")).alias("lateness_s")))


def publish_lines_to_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The keyless topic records for every line, unchanged (see sinks.topic to send them)."""
    return topic_records(_lines(spark, tables_dir).select("value"), topic)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over tables registered under their own names.

_PARSED_SQL = """
SELECT line_no, value, p,
  CASE WHEN len(p) < 5 THEN 'too_few_fields'
       WHEN NOT (regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
             AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
             AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
             AND regexp_full_match(p[5], '[+-]?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL)
         THEN 'bad_number'
       WHEN TRY_CAST(p[5] AS BIGINT) < 1000000000 OR TRY_CAST(p[5] AS BIGINT) >= 4102444800
         THEN 'time_out_of_range'
  END AS reason
FROM (SELECT line_no, value, string_split(value, ',') AS p FROM behavior_lines)
"""

LOAD_BEHAVIOR_LOG_SQL = f"""
SELECT line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS item_id,
       CAST(p[3] AS INTEGER) AS category_id, p[4] AS behavior, CAST(p[5] AS BIGINT) AS epoch_s,
       make_timestamp(CAST(p[5] AS BIGINT) * 1000000) AS ts
FROM ({_PARSED_SQL}) WHERE reason IS NULL
"""

BEHAVIOR_LINE_REJECTS_SQL = f"""
SELECT line_no, value, reason FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL
"""

_LINE_COUNTS_SQL = f"""
SELECT CAST((epoch_s // 300 + r.i) * 300000 AS BIGINT) AS window_end_ms, item_id, CAST(count(*) AS BIGINT) AS views
FROM ({LOAD_BEHAVIOR_LOG_SQL}) v CROSS JOIN range(1, 13) AS r(i)
WHERE behavior = 'pv' GROUP BY ALL
"""

HOT_ITEMS_FROM_LINES_SQL = f"""
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank
  FROM ({_LINE_COUNTS_SQL}))
WHERE rank <= 5
"""

PAGE_VIEWS_FROM_LINES_SQL = f"""
SELECT CAST((epoch_s // 3600 + 1) * 3600000 AS BIGINT) AS window_end_ms, CAST(count(*) AS BIGINT) AS views
FROM ({LOAD_BEHAVIOR_LOG_SQL}) WHERE behavior = 'pv' GROUP BY ALL
"""

LABELED_STAGE_ROWS_SQL = f"""
SELECT 'events' AS stage, CAST(to_json({{'user_id': user_id, 'item_id': item_id, 'category_id': category_id,
       'behavior': behavior, 'epoch_s': epoch_s}}) AS VARCHAR) AS record FROM ({LOAD_BEHAVIOR_LOG_SQL})
UNION ALL
SELECT 'counts', CAST(to_json({{'window_end_ms': window_end_ms, 'item_id': item_id, 'views': views}}) AS VARCHAR)
FROM ({_LINE_COUNTS_SQL})
UNION ALL
SELECT 'rankings', CAST(to_json({{'window_end_ms': window_end_ms, 'rank': rank, 'item_id': item_id,
       'views': views}}) AS VARCHAR) FROM ({HOT_ITEMS_FROM_LINES_SQL})
"""

LATE_LINE_REPORT_SQL = f"""
SELECT line_no, epoch_s, seen - epoch_s AS lateness_s FROM (
  SELECT line_no, epoch_s,
         max(epoch_s) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({LOAD_BEHAVIOR_LOG_SQL}))
WHERE epoch_s < seen
"""

PUBLISH_LINES_TO_TOPIC_SQL = """
SELECT 'testTopic' AS topic, CAST(NULL AS VARCHAR) AS key, value FROM behavior_lines
"""
