"""Ad clicks, logins and orders on small hand-made logs, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.clicks import blacklist, capped, capped_excess
from eventide.operators.logins import fail_streaks, successes_after_streaks
from eventide.operators.orders import pay_latency_quantiles, pay_timeouts, reconcile

DAY = 1_772_409_600  # 2026-03-02 00:00:00 UTC


def clicks_frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint")


def test_cap_above_a_thousand_splits_the_second_that_crosses_it(spark):
    # Made-up clicks for the test: 1,000 in each of three seconds, from two cities.
    rows = [(1, 7, "p", "ab"[i % 2], DAY + i // 1000) for i in range(3000)]
    df = clicks_frame(spark, rows)
    counts = lambda part: {(r.epoch_s - DAY, r.city): r["count"] for r in part.groupBy("epoch_s", "city").count().collect()}
    assert counts(capped(df, cap=1600)) == {(0, "a"): 500, (0, "b"): 500, (1, "a"): 500, (1, "b"): 100}
    assert counts(capped_excess(df, cap=1600)) == {(1, "b"): 400, (2, "a"): 500, (2, "b"): 500}
    assert [(r.clicks, r.blocked_at_s - DAY) for r in blacklist(df, cap=1600).collect()] == [(3000, 1)]
    assert capped(df, cap=3000).count() == 3000 and capped_excess(df, cap=3000).isEmpty()


def test_blacklist_and_cap(spark):
    # Made-up clicks for the test.
    rows = [(1, 7, "p", "c", DAY + i // 2) for i in range(8)]          # 8 clicks, ties in pairs
    rows += [(1, 7, "p", None, DAY + 86_400 + i) for i in range(3)]    # next day: 3 clicks
    rows += [(2, 7, None, "c", DAY + 5)] * 4                           # exact repeats
    df = clicks_frame(spark, rows)
    got = {(r.user_id, r.day.isoformat()): (r.clicks, r.blocked_at_s) for r in blacklist(df, cap=3).collect()}
    assert got == {(1, "2026-03-02"): (8, DAY + 1), (2, "2026-03-02"): (4, DAY + 5)}
    kept = capped(df, cap=3)
    excess = capped_excess(df, cap=3)
    assert kept.count() == 3 + 3 + 3
    assert kept.count() + excess.count() == df.count()
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(kept.unionAll(excess).collect(), key=key) == sorted(df.collect(), key=key)


def test_fail_streaks_against_brute_force(spark):
    rnd = random.Random(3)
    rows = []  # made-up logins from a documentation address range
    for user in range(6):
        t = DAY
        for _ in range(60):
            t += rnd.choice([0, 0, 1, 1, 2, 3, 5])
            rows.append((user, "10.0.0.1", rnd.choice(["fail", "fail", "FAIL", "success", "fail ", None]), t))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "user_id bigint, ip string, outcome string, epoch_s bigint")
    got = sorted(tuple(r) for r in fail_streaks(df, chunk_s=7).collect())

    want = []
    for user in range(6):
        ev = [(t, (o or "").strip().lower()) for u, _, o, t in rows if u == user]
        fails = sorted(t for t, o in ev if o == "fail")
        succ = [t for t, o in ev if o == "success"]
        run = []
        for t in fails:
            if run and (t - run[-1] > 2 or any(run[-1] < s < t for s in succ)):
                if len(run) >= 2:
                    want.append((user, run[0], run[-1], len(run)))
                run = []
            run.append(t)
        if len(run) >= 2:
            want.append((user, run[0], run[-1], len(run)))
    assert got == sorted(want)


def order_frame(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, action string, tx_id string, epoch_s bigint")


def test_timeouts_and_reconcile(spark):
    # Made-up orders, payments and receipts for the test.
    orders = order_frame(spark, [
        (1, "create", "", DAY), (1, "pay", "t1", DAY + 60),
        (2, "create", "", DAY), (2, "PAY", "t2", DAY + 1000),
        (3, "create", "", DAY), (3, "create", "", DAY + 5),
        (4, "pay", "t4", DAY + 10), (4, "pay", "t4", DAY + 12),
        (5, "create", "", DAY + 100), (5, "pay", "t5", DAY + 50),
    ])
    got = {r.order_id: r.outcome for r in pay_timeouts(orders).collect()}
    assert got == {2: "paid_late", 3: "unpaid"}
    receipts = spark.createDataFrame(
        [("t1", "wallet", DAY + 55), ("t1", "card", DAY + 55), ("t2", "card", DAY + 5000), ("t9", "card", DAY)],
        "tx_id string, channel string, epoch_s bigint")
    rec = {r.tx_id: (r.channel, r.status) for r in reconcile(orders, receipts).collect()}
    assert rec == {"t1": ("card", "matched"), "t2": ("card", "too_far"), "t4": (None, "no_receipt"),
                   "t5": (None, "no_receipt"), "t9": ("card", "no_payment")}


def test_latency_quantiles_rank_error(spark, tables_root):
    orders = spark.read.parquet(f"{tables_root}/sf0.01/order_events.parquet")
    got = pay_latency_quantiles(orders).collect()
    events = orders.withColumn("action", F.lower(F.trim("action")))
    per_order = (events.groupBy("order_id")
                 .agg(F.min(F.when(F.col("action") == "create", F.col("epoch_s"))).alias("c"),
                      F.min(F.when(F.col("action") == "pay", F.col("epoch_s"))).alias("p"))
                 .filter("c is not null and p is not null")
                 .select(F.date_from_unix_date(F.floor(F.col("c") / 86400).cast("int")).alias("day"),
                         (F.col("p") - F.col("c")).alias("d")).collect())
    for row in got:
        delays = sorted(r.d for r in per_order if r.day == row.day)
        assert row.orders == len(delays)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for d in delays if d < v)
            hi = sum(1 for d in delays if d <= v)
            target = q * len(delays)
            slack = 0.01 * len(delays) + 1
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("chunk_s", [5, 86_400])
def test_a_success_ends_one_streak_only(spark, chunk_s):
    # Made-up logins from a documentation address range: time, outcome, address.
    events = {1: [(0, "fail", "a"), (1, "fail", "a"), (3, "success", "192.0.2.9"), (3, "Success ", "192.0.2.10"), (3, "success", None), (4, "success", "192.0.2.1")],
              2: [(0, "fail", None), (0, "fail", None), (0, "success", None), (2, "success", "192.0.2.1")],
              3: [(0, "fail", None), (1, "fail", None), (4, "success", None)],
              4: [(8, "fail", None), (9, "fail", None), (12, "fail", None), (13, "fail", None), (14, "success", "192.0.2.7")],
              5: [(0, "fail", None), (1, "success", None)]}
    rows = [(user, ip, outcome, DAY + t) for user, seen in events.items() for t, outcome, ip in seen]
    df = spark.createDataFrame(rows[::-1], "user_id bigint, ip string, outcome string, epoch_s bigint")
    for wait, more in ((2, []), (6, [(3, 0, 1, 2, 4, None)])):
        got = sorted((r.user_id, r.start_s - DAY, r.end_s - DAY, r.fails, r.success_s - DAY, r.ip)
                     for r in successes_after_streaks(df, wait, chunk_s=chunk_s).collect())
        assert got == [(1, 0, 1, 2, 3, "192.0.2.10"), (2, 0, 0, 2, 0, None), *more, (4, 12, 13, 2, 14, "192.0.2.7")]
