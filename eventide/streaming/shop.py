"""Live stateful jobs over clicks, logins, orders and receipts.

Each keeps a small state per key and drops it once event time shows that the key
can no longer change the result. `applyInPandasWithState` is called for parts of
many keys, as a call takes far longer than the few rows of one key.
Inputs arrive in event-time order (watermark delay one second, so that rows of
one second may come in several micro-batches), so a
timeout firing means event time has passed the point in question.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.eventtime import event_ts, utc_day, window_end_ms
from eventide.functions.parsing import normalized_word

DAY_MS = 86_400_000
EPOCH_ORDINAL = 719_163  # date(1970, 1, 1).toordinal()
TIMEOUT = GroupStateTimeout.EventTimeTimeout


#: Parts that keys are dealt to. A checkpoint belongs to the number it began with.
KEY_PARTS = 256


def _each_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str], step: Callable, schema: str, parts: int = KEY_PARTS) -> DataFrame:
    """Run `step(key, rows, kept, now_ms)` for each key of a stream with rows in a micro-batch, or whose time is up.

    `rows` has the key's `values` in order of epoch_s, or is None when its time is
    up; `kept` is what the last step kept, or None. A step returns what to keep
    (None: nothing), until which event time in ms, and the rows to report.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def fn(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        known = {tuple(key): (due, kept) for key, due, kept in json.loads(state.get[0])} if state.exists else {}
        arrived, reports = {}, []
        if not state.hasTimedOut:
            table = pd.concat(list(batches)).sort_values("epoch_s", kind="stable")[[*keys, *values]]
            for row in table.astype(object).where(table.notna(), None).itertuples(index=False, name=None):
                arrived.setdefault(row[:len(keys)], []).append(row[len(keys):])
        over = [key for key, (due, _) in known.items() if due < now and key not in arrived]
        for key in [*arrived, *over]:
            kept, due, found = step(key, arrived.get(key), known.pop(key, (0, None))[1], now)
            reports += found
            if kept is not None:
                known[key] = (max(due, now + 1), kept)
        if known:
            state.update((json.dumps([(key, due, kept) for key, (due, kept) in known.items()]),))
            state.setTimeoutTimestamp(max(min(due for due, _ in known.values()), now + 1))
        elif state.exists:
            state.remove()
        if reports:
            yield pd.DataFrame(reports, columns=names, dtype=object)

    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    return dealt.groupBy("part").applyInPandasWithState(fn, schema, "kept STRING", "append", TIMEOUT)


def _id_text(name: str):
    """An id as text: pandas would turn a column of numbers with nulls into floats."""
    return F.col(name).cast("string").alias(name)


def _id(text: str | None) -> int | None:
    return None if text is None else int(text)


def _stamped(df: DataFrame, delay: str) -> DataFrame:
    return df.withColumn("ts", event_ts("epoch_s")).withWatermark("ts", delay)


# ---------------------------------------------------------------- clicks per province

def province_click_counts(clicks: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                          delay: str = "0 seconds") -> DataFrame:
    """Final sliding-window click counts per normalised province: window_end_ms, province, clicks.

    Each window is emitted once, when the watermark passes its end.
    """
    keyed = _stamped(clicks.select(normalized_word("province").alias("province"), "epoch_s"), delay)
    return (keyed.groupBy(F.window("ts", size, slide).alias("window"), "province")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(window_end_ms("window").alias("window_end_ms"), "province", "clicks"))


# ---------------------------------------------------------------- click blacklist

BLACKLIST_SCHEMA = "user_id BIGINT, ad_id BIGINT, day DATE, blocked_at_s BIGINT"


def _blacklist_step(cap: int):
    def step(key, rows, kept, now):
        if rows is None:
            return None, None, []  # the day is over
        user_id, ad_id, day = key
        clicks, reported = kept or (0, False)
        total, found = clicks + len(rows), []
        if not reported and total > cap:
            reported = True
            found.append((_id(user_id), _id(ad_id), date.fromordinal(EPOCH_ORDINAL + day), rows[cap - clicks][0]))
        return (total, reported), (day + 1) * DAY_MS, found

    return step


def click_blacklist_stream(clicks: DataFrame, cap: int = 100, delay: str = "1 second") -> DataFrame:
    """Each (user_id, ad_id, UTC day) once, when its clicks first exceed cap.

    blocked_at_s is the time of click cap + 1. State per pair and day is a
    counter, dropped when event time passes the end of the day.
    """
    keyed = _stamped(clicks.select(_id_text("user_id"), _id_text("ad_id"), F.unix_date(utc_day("epoch_s")).alias("day"), "epoch_s"), delay)
    return _each_key(keyed, ["user_id", "ad_id", "day"], ["epoch_s"], _blacklist_step(cap), BLACKLIST_SCHEMA)


# ---------------------------------------------------------------- login failure alerts

ALERT_SCHEMA = "user_id BIGINT, start_s BIGINT, alert_s BIGINT"


def _login_step(max_gap_s: int):
    def step(key, rows, kept, now):
        if rows is None:
            return None, None, []
        last_fail, start_s, fails, last_success = kept or (None, None, 0, None)
        alerts = []
        for t, o in rows:
            if o == "success":
                if last_fail is not None and t > last_fail and last_success is None:
                    last_success = t  # the first success after the latest failure
                continue
            broken = (last_fail is None or t - last_fail > max_gap_s
                      or (last_success is not None and last_success < t))
            if broken:
                start_s, fails = t, 0
            fails += 1
            if last_fail is None or t > last_fail:
                last_success = None
            last_fail = t
            if fails == 2:
                alerts.append((_id(key[0]), start_s, t))
        if last_fail is None or (last_fail + max_gap_s) * 1000 < now:
            return None, None, alerts  # no later failure can join the open streak
        return (last_fail, start_s, fails, last_success), (last_fail + max_gap_s) * 1000, alerts

    return step


def login_alert_stream(logins: DataFrame, max_gap_s: int = 2, delay: str = "1 second") -> DataFrame:
    """One alert per failure streak, when its second failure arrives.

    State per user is the open streak; it is dropped once event time passes
    the last failure by more than max_gap_s, when no later failure can join.
    """
    o = normalized_word("outcome")
    rows = _stamped(logins.select(_id_text("user_id"), "epoch_s", o.alias("o")).filter(F.col("o").isin("fail", "success")),
                    delay)
    return _each_key(rows, ["user_id"], ["epoch_s", "o"], _login_step(max_gap_s), ALERT_SCHEMA)


# ---------------------------------------------------------------- order payment timeouts

ORDER_OUT_SCHEMA = "kind STRING, order_id BIGINT, created_s BIGINT, alert_s BIGINT, tx_id STRING, epoch_s BIGINT"


def _order_step(timeout_s: int, orphan_wait_s: int, retention_s: int):
    def out(kind, order_id, created=None, alert=None, tx=None, epoch=None):
        return (kind, order_id, created, alert, tx, epoch)

    def next_timeout(created, paid, settled, orphan_done):
        if created is not None and paid is None and not settled:
            return (created + timeout_s) * 1000
        if created is None and paid is not None and not orphan_done:
            return (paid + orphan_wait_s) * 1000
        return (max(x for x in (created, paid) if x is not None) + retention_s) * 1000

    def step(key, rows, kept, now):
        order_id = _id(key[0])
        created, paid, settled, orphan_done, pays = kept or (None, None, False, False, [])
        emitted = []
        if rows is None:
            if created is not None and paid is None and not settled:
                settled = True
                emitted.append(out("alert", order_id, created, created + timeout_s))
            elif created is None and paid is not None and not orphan_done:
                orphan_done = True
                emitted += [out("orphan", order_id, tx=tx, epoch=e) for tx, e in pays]
            else:
                return None, None, []
        else:
            for action, tx, e in rows:
                if action == "create":
                    created = e if created is None else min(created, e)
                else:
                    paid = e if paid is None else min(paid, e)
                    if created is None and orphan_done:
                        emitted.append(out("orphan", order_id, tx=tx, epoch=e))
                    elif created is None:
                        pays.append([tx, e])
            if created is not None:
                pays = []
            if created is not None and paid is not None and not settled:
                # Paid in time, or after the deadline, when the alert is still due.
                settled = True
                emitted.append(out("paid", order_id, created, epoch=paid) if paid - created <= timeout_s
                               else out("alert", order_id, created, created + timeout_s))
        return (created, paid, settled, orphan_done, pays), next_timeout(created, paid, settled, orphan_done), emitted

    return step


def order_timeout_stream(orders: DataFrame, timeout_s: int = 900, orphan_wait_s: int = 900,
                         retention_s: int = 86_400, delay: str = "1 second") -> DataFrame:
    """Alerts for orders unpaid timeout_s after creation, and orphan payments.

    Output kind 'alert' (order_id, created_s, alert_s = created_s + timeout_s),
    'paid' (an order paid in time: order_id, created_s, epoch_s of the payment)
    or 'orphan' (a pay row whose order was not created within orphan_wait_s:
    order_id, tx_id, epoch_s). State per order is dropped retention_s after its
    last relevant time. Rows of an order that come later than that may be
    reported again; `final_alerts` and `final_orphans` settle such cases.
    """
    rows = orders.select(_id_text("order_id"), normalized_word("action").alias("action"), "tx_id", "epoch_s")
    rows = _stamped(rows.filter(F.col("action").isin("create", "pay")), delay)
    return _each_key(rows, ["order_id"], ["action", "tx_id", "epoch_s"], _order_step(timeout_s, orphan_wait_s, retention_s), ORDER_OUT_SCHEMA)


def final_alerts(reported: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Orders not paid in time by all reports of an order timeout stream: order_id, created_s, alert_s.

    An alert falls when another report shows the order created earlier and paid
    in time, or paid before it was created.
    """
    orders = reported.groupBy("order_id").agg(F.min("created_s").alias("created_s"), F.min("epoch_s").alias("paid_s"))
    late = F.col("paid_s").isNull() | (F.col("paid_s") - F.col("created_s") > timeout_s)
    return (orders.filter(F.col("created_s").isNotNull() & late)
            .select("order_id", "created_s", (F.col("created_s") + timeout_s).alias("alert_s")))


def final_orphans(reported: DataFrame) -> DataFrame:
    """Payments of an order timeout stream whose order no report shows as created: order_id, tx_id, epoch_s."""
    created = reported.filter(F.col("created_s").isNotNull()).select("order_id")
    return (reported.filter(F.col("kind") == "orphan").join(created, "order_id", "left_anti")
            .select("order_id", "tx_id", "epoch_s"))


# ---------------------------------------------------------------- payment / receipt matching

MATCH_SCHEMA = "tx_id STRING, pay_s BIGINT, receipt_s BIGINT, channel STRING, status STRING"


def _match_step(max_gap_s: int, retention_s: int):
    def status_of(pay_s, receipt_s):
        return "matched" if abs(receipt_s - pay_s) <= max_gap_s else "too_far"

    def step(key, rows, kept, now):
        (tx_id,) = key
        pay_s, receipt_s, channel, status = kept or (None, None, None, None)
        emitted = []
        if rows is None:
            if status is not None:
                return None, None, []
            status = "no_receipt" if receipt_s is None else "no_payment"
            emitted.append((tx_id, pay_s, receipt_s, channel, status))
        else:
            for side, e, ch in rows:
                if side == "pay":
                    pay_s = e if pay_s is None else min(pay_s, e)
                elif receipt_s is None or (e, ch) < (receipt_s, channel):
                    receipt_s, channel = e, ch
            if pay_s is not None and receipt_s is not None and status in (None, "no_receipt", "no_payment"):
                status = status_of(pay_s, receipt_s)
                emitted.append((tx_id, pay_s, receipt_s, channel, status))
        first = min(x for x in (pay_s, receipt_s) if x is not None)
        wait = max_gap_s if status is None else retention_s
        return (pay_s, receipt_s, channel, status), (first + wait) * 1000, emitted

    return step


def receipt_match_stream(orders: DataFrame, receipts: DataFrame, max_gap_s: int = 1800,
                         retention_s: int = 86_400, delay: str = "1 second") -> DataFrame:
    """Match payments and receipts by tx_id as both streams arrive.

    A tx_id is reported 'matched' or 'too_far' as soon as both sides are
    seen; a side still alone max_gap_s after it arrived is reported
    'no_receipt' or 'no_payment'. If its partner turns up later the tx_id
    is reported again as 'too_far'; `final_matches` keeps that last word.
    """
    pays = (orders.select(normalized_word("action").alias("action"), "tx_id", "epoch_s")
            .filter((F.col("action") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .select("tx_id", F.lit("pay").alias("side"), "epoch_s", F.lit(None).cast("string").alias("channel")))
    recs = receipts.select("tx_id", F.lit("receipt").alias("side"), "epoch_s", "channel")
    rows = _stamped(pays, delay).unionByName(_stamped(recs, delay))
    return _each_key(rows, ["tx_id"], ["side", "epoch_s", "channel"], _match_step(max_gap_s, retention_s), MATCH_SCHEMA)


def final_matches(reported: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """The last word per tx_id of a match stream's output.

    Both sides' times are brought together over all reports of a tx_id, so a
    partner that came after the state was dropped still gives 'too_far'.
    """
    receipt = F.min(F.when(F.col("receipt_s").isNotNull(), F.struct("receipt_s", "channel")))
    sides = reported.groupBy("tx_id").agg(F.min("pay_s").alias("pay_s"), receipt.alias("r"))
    gap = F.abs(F.col("r.receipt_s") - F.col("pay_s"))
    status = (F.when(F.col("r").isNull(), "no_receipt").when(F.col("pay_s").isNull(), "no_payment")
              .when(gap <= max_gap_s, "matched").otherwise("too_far"))
    return sides.select("tx_id", "pay_s", "r.receipt_s", "r.channel", status.alias("status"))
