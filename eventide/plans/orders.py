"""Batch jobs over order events and payment receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import orders as ops
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "order_events")


def order_pay_timeouts(spark: SparkSession, tables_dir: str, timeout_s: int = 900) -> DataFrame:
    """Orders not paid within timeout_s of creation: 'unpaid' or 'paid_late'."""
    return ops.pay_timeouts(_events(spark, tables_dir), timeout_s)


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay events whose order was never created."""
    return ops.orphan_payments(_events(spark, tables_dir))


def order_receipt_reconcile(spark: SparkSession, tables_dir: str, max_gap_s: int = 1800) -> DataFrame:
    """Payments against the provider's receipts by tx_id, with a status per tx_id."""
    return ops.reconcile(_events(spark, tables_dir), read_table(spark, tables_dir, "receipts"), max_gap_s)


def order_pay_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of creation-to-payment delay per day."""
    return ops.pay_latency_quantiles(_events(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_ORDERS_SQL = """
SELECT order_id, min(CASE WHEN lower(trim(action)) = 'create' THEN epoch_s END) AS created_s,
       min(CASE WHEN lower(trim(action)) = 'pay' THEN epoch_s END) AS paid_s
FROM order_events GROUP BY order_id HAVING created_s IS NOT NULL
"""

ORDER_PAY_TIMEOUTS_SQL = f"""
SELECT order_id, created_s, paid_s, CASE WHEN paid_s IS NULL THEN 'unpaid' ELSE 'paid_late' END AS outcome
FROM ({_ORDERS_SQL}) WHERE paid_s IS NULL OR paid_s - created_s > 900
"""

ORPHAN_PAYMENTS_SQL = """
SELECT order_id, tx_id, epoch_s FROM order_events
WHERE lower(trim(action)) = 'pay'
  AND order_id NOT IN (SELECT order_id FROM order_events WHERE lower(trim(action)) = 'create')
"""

ORDER_RECEIPT_RECONCILE_SQL = """
WITH p AS (SELECT tx_id, min(epoch_s) AS pay_s FROM order_events
           WHERE lower(trim(action)) = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, epoch_s AS receipt_s, channel FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, channel) AS k FROM receipts) WHERE k = 1)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, pay_s, receipt_s, channel,
       CASE WHEN receipt_s IS NULL THEN 'no_receipt' WHEN pay_s IS NULL THEN 'no_payment'
            WHEN abs(receipt_s - pay_s) > 1800 THEN 'too_far' ELSE 'matched' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""
