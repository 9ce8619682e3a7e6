"""Order lifecycle checks: payment timeouts, orphan payments, receipt matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.eventtime import utc_day
from eventide.functions.parsing import normalized_word

CREATE = "create"
PAY = "pay"


def with_action(events: DataFrame) -> DataFrame:
    return events.withColumn("action", normalized_word("action"))


def order_summary(events: DataFrame) -> DataFrame:
    """One row per order with a create row: order_id, created_s, paid_s (null when unpaid)."""
    e = with_action(events)
    return (e.groupBy("order_id")
            .agg(F.min(F.when(F.col("action") == CREATE, F.col("epoch_s"))).alias("created_s"),
                 F.min(F.when(F.col("action") == PAY, F.col("epoch_s"))).alias("paid_s"))
            .filter(F.col("created_s").isNotNull()))


def pay_timeouts(events: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Orders unpaid, or paid more than timeout_s after creation."""
    s = order_summary(events)
    outcome = (F.when(F.col("paid_s").isNull(), F.lit("unpaid"))
               .when(F.col("paid_s") - F.col("created_s") > timeout_s, F.lit("paid_late")))
    return (s.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
            .select("order_id", "created_s", "paid_s", "outcome"))


def orphan_payments(events: DataFrame) -> DataFrame:
    """Pay rows whose order has no create row anywhere."""
    e = with_action(events)
    created = e.filter(F.col("action") == CREATE).select("order_id").distinct()
    return (e.filter(F.col("action") == PAY).join(created, "order_id", "left_anti")
            .select("order_id", "tx_id", "epoch_s"))


def payments_by_tx(events: DataFrame) -> DataFrame:
    """Earliest payment per non-empty tx_id: tx_id, pay_s."""
    e = with_action(events)
    return (e.filter((F.col("action") == PAY) & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .groupBy("tx_id").agg(F.min("epoch_s").alias("pay_s")))


def receipts_by_tx(receipts: DataFrame) -> DataFrame:
    """Earliest receipt per tx_id and its channel (ties by channel): tx_id, receipt_s, channel."""
    first = F.min(F.struct(F.col("epoch_s"), F.col("channel")))
    return (receipts.groupBy("tx_id").agg(first.alias("_r"))
            .select("tx_id", F.col("_r.epoch_s").alias("receipt_s"), F.col("_r.channel").alias("channel")))


def reconcile(events: DataFrame, receipts: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Payments and receipts matched by tx_id, with a status for each tx_id.

    Both sides are reduced to one row per tx_id before the join, so the
    join's keys are unique on each side.
    """
    joined = payments_by_tx(events).join(receipts_by_tx(receipts), "tx_id", "full_outer")
    status = (F.when(F.col("receipt_s").isNull(), F.lit("no_receipt"))
              .when(F.col("pay_s").isNull(), F.lit("no_payment"))
              .when(F.abs(F.col("receipt_s") - F.col("pay_s")) > max_gap_s, F.lit("too_far"))
              .otherwise(F.lit("matched")))
    return joined.select("tx_id", "pay_s", "receipt_s", "channel", status.alias("status"))


def order_ledger(events: DataFrame, receipts: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Where each order stands: order_id, created_s, paid_s, tx_id, receipt_s, state.

    paid_s and tx_id are those of the earliest payment, receipt_s is the earliest
    receipt of exactly that tx_id (an empty one has none). state is the first
    that applies of 'never_created', 'unpaid', 'no_receipt', 'paid_late' (more
    than timeout_s after creation) and 'settled'.
    """
    e = with_action(events).filter(F.col("action").isin(CREATE, PAY))
    orders = e.groupBy("order_id").agg(F.min(F.when(F.col("action") == CREATE, F.col("epoch_s"))).alias("created_s"),
                                       F.min(F.when(F.col("action") == PAY, F.struct("epoch_s", "tx_id"))).alias("p"))
    orders = orders.select("order_id", "created_s", F.col("p.epoch_s").alias("paid_s"), "p.tx_id")
    # orders without a transaction match no receipt; a key of their own spreads them over the join's tasks
    key = F.when(F.col("tx_id") != "", F.concat(F.lit("t"), "tx_id")).otherwise(F.concat(F.lit("o"), F.col("order_id").cast("string")))
    first = receipts.groupBy(F.concat(F.lit("t"), "tx_id").alias("key")).agg(F.min("epoch_s").alias("receipt_s"))
    state = (F.when(F.col("created_s").isNull(), "never_created").when(F.col("paid_s").isNull(), "unpaid")
             .when(F.col("receipt_s").isNull(), "no_receipt")
             .when(F.col("paid_s") - F.col("created_s") > timeout_s, "paid_late").otherwise("settled"))
    return (orders.withColumn("key", key).join(first, "key", "left")
            .select("order_id", "created_s", "paid_s", "tx_id", "receipt_s", state.alias("state")))


def unmatched_receipts(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts whose tx_id no payment names (input columns)."""
    paid = with_action(events).filter((F.col("action") == PAY) & (F.col("tx_id") != "")).select("tx_id")
    return receipts.join(paid, "tx_id", "left_anti").select(*receipts.columns)


def pay_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of creation: paid orders and approximate p50, p90, p99 delays (s).

    percentile_approx keeps a mergeable summary per day, so the rank error is
    at most 1 / accuracy of the day's orders at any scale.
    """
    paid = order_summary(events).filter(F.col("paid_s").isNotNull())
    delay = (F.col("paid_s") - F.col("created_s"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (paid.groupBy(utc_day("created_s").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("day", "orders", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))
