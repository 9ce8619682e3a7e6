"""Whole jobs over the feed of raw ad-click, login, order and receipt lines (`service_lines`).

Each `run_` job writes all of its outputs to a folder, as versioned tables (see
sinks.tables). The functions of (spark, tables_dir) run the job into a fresh
folder of the session's checkpoint folder and return its main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import clicks, orders
from eventide.session import scratch_path, use_utc
from eventide.sinks.tables import read_latest, write_version
from eventide.sources.service_logs import LAYOUTS, events_of, rejects_of, with_fields
from eventide.sources.tables import table_path

REJECTS = "rejects"


def _parsed(spark: SparkSession, lines_path: str) -> DataFrame:
    use_utc(spark)
    return with_fields(spark.read.parquet(lines_path))


def run_load_job(spark: SparkSession, lines_path: str, out_dir: str) -> None:
    """Parse all lines once and write them to one typed table for each log, and one for invalid lines.

    Read a table with `loaded_log`.
    """
    parsed = _parsed(spark, lines_path)
    table = F.when(F.col("reason").isNull(), F.col("log")).otherwise(REJECTS)
    kept = parsed.withColumns({"table": table, "value": F.when(F.col("reason").isNotNull(), F.col("value"))})
    write_version(kept, out_dir, partition_by=["table"])


def loaded_log(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the tables of `run_load_job`: a log's entry_no and fields, or 'rejects' (entry_no, log, value, reason)."""
    columns = ["log", "value", "reason"] if name == REJECTS else LAYOUTS[name].fieldNames()
    return read_latest(spark, out_dir).filter(F.col("table") == name).select("entry_no", *columns)


def load_service_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed events of all four logs; fields that a log does not have are null."""
    out_dir = scratch_path(spark, "service-logs")
    run_load_job(spark, table_path(tables_dir, "service_lines"), out_dir)
    return read_latest(spark, out_dir).filter(F.col("table") != REJECTS).select(
        "entry_no", "log", "epoch_s", "user_id", "ad_id", "province", "city", "ip", "outcome", "order_id", "action", "tx_id", "channel")


def run_order_ledger_job(spark: SparkSession, lines_path: str, out_dir: str, timeout_s: int = 900) -> None:
    """Follow orders through the raw logs and write ledger/, unmatched_receipts/ and rejects/."""
    parsed = _parsed(spark, lines_path)
    events, receipts = events_of(parsed, "order"), events_of(parsed, "receipt")
    write_version(orders.order_ledger(events, receipts, timeout_s), f"{out_dir}/ledger")
    write_version(orders.unmatched_receipts(events, receipts), f"{out_dir}/unmatched_receipts")
    ours = F.coalesce(F.col("log").isin("order", "receipt"), F.lit(False))
    write_version(rejects_of(parsed.filter(ours)), f"{out_dir}/rejects")


def order_ledger_from_lines(spark: SparkSession, tables_dir: str, timeout_s: int = 900) -> DataFrame:
    """Where each order of the raw logs stands, from creation through payment to the provider's receipt."""
    out_dir = scratch_path(spark, "order-ledger")
    run_order_ledger_job(spark, table_path(tables_dir, "service_lines"), out_dir, timeout_s)
    return read_latest(spark, f"{out_dir}/ledger")


def run_ad_report_job(spark: SparkSession, lines_path: str, out_dir: str, cap: int = 100) -> None:
    """Count clicks within each user's daily cap on an ad per province and sliding hour.

    Writes provinces/, over_cap/ (users, ads and days beyond the cap) and rejects/.
    """
    parsed = _parsed(spark, lines_path)
    events = events_of(parsed, "ad_click")
    counted = clicks.capped(events, cap, order=["entry_no"])
    write_version(clicks.clicks_by_province_sliding(counted), f"{out_dir}/provinces")
    write_version(clicks.blacklist(events, cap), f"{out_dir}/over_cap")
    write_version(rejects_of(parsed.filter(F.col("log") == "ad_click")), f"{out_dir}/rejects")


def ad_report_from_lines(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Clicks per province and sliding hour from the raw log, without those beyond the daily cap."""
    out_dir = scratch_path(spark, "ad-report")
    run_ad_report_job(spark, table_path(tables_dir, "service_lines"), out_dir, cap)
    return read_latest(spark, f"{out_dir}/provinces")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over tables registered under their own names.

_LONG = "[+-]?[0-9]+"


def _log_sql(log: str) -> str:
    """The valid lines of one log."""
    fields = LAYOUTS[log].fields
    number = {i: f for i, f in enumerate(fields, 1) if f.dataType.typeName() == "long"}
    valid = " AND ".join(f"regexp_full_match(p[{i}], '{_LONG}') AND TRY_CAST(p[{i}] AS BIGINT) IS NOT NULL" for i in number)
    columns = ", ".join(f"TRY_CAST(p[{i}] AS BIGINT) AS {f.name}" if i in number else f"p[{i}] AS {f.name}" for i, f in enumerate(fields, 1))
    return f"""SELECT * FROM (SELECT entry_no, log, {columns} FROM (SELECT *, string_split(value, ',') AS p FROM service_lines)
               WHERE log = '{log}' AND len(p) >= {len(fields)} AND {valid}) WHERE epoch_s >= 1000000000 AND epoch_s < 4102444800"""


LOAD_SERVICE_LOGS_SQL = f"""
SELECT entry_no, log, epoch_s, user_id, ad_id, province, city, ip, outcome, order_id, action, tx_id, channel
FROM (({_log_sql('ad_click')}) UNION ALL BY NAME ({_log_sql('login')}) UNION ALL BY NAME ({_log_sql('order')})
      UNION ALL BY NAME ({_log_sql('receipt')}))
"""

ORDER_LEDGER_FROM_LINES_SQL = f"""
WITH e AS (SELECT *, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS a FROM ({_log_sql('order')})),
c AS (SELECT order_id, min(epoch_s) AS created_s FROM e WHERE a = 'create' GROUP BY order_id),
p AS (SELECT order_id, epoch_s AS paid_s, tx_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, tx_id) AS k FROM e WHERE a = 'pay') WHERE k = 1),
r AS (SELECT tx_id, min(epoch_s) AS receipt_s FROM ({_log_sql('receipt')}) WHERE tx_id <> '' GROUP BY tx_id)
SELECT order_id, created_s, paid_s, p.tx_id, receipt_s,
       CASE WHEN created_s IS NULL THEN 'never_created' WHEN paid_s IS NULL THEN 'unpaid' WHEN receipt_s IS NULL THEN 'no_receipt'
            WHEN paid_s - created_s > 900 THEN 'paid_late' ELSE 'settled' END AS state
FROM c FULL JOIN p USING (order_id) LEFT JOIN r ON r.tx_id = p.tx_id
"""

AD_REPORT_FROM_LINES_SQL = f"""
SELECT CAST((epoch_s // 300 + r.i) * 300000 AS BIGINT) AS window_end_ms, lower(regexp_replace(province, '^\\s+|\\s+$', '', 'g')) AS province,
       CAST(count(*) AS BIGINT) AS clicks
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, entry_no) AS k FROM ({_log_sql('ad_click')}))
CROSS JOIN range(1, 13) AS r(i) WHERE k <= 100 GROUP BY ALL
"""
