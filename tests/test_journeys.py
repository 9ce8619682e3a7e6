"""Moves between items, retention, funnels and ad credits on small made-up logs, against brute force."""

import random
from collections import Counter

import pytest

from eventide.operators.journeys import daily_retention, next_items, purchase_funnel, purchases_by_ad

DAY = 1_772_409_600  # 2026-03-02 00:00:00 UTC
ACTIONS = "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint"


def made_up_actions(seed, users=8, rows=500, span=5000):
    rnd = random.Random(seed)
    out = [(rnd.randrange(users), rnd.choice([1, 2, 3, 4, None]), rnd.choice([7, 8, None]),
            rnd.choice(["pv", "pv", "pv", "PV", "cart", "buy", None]), DAY + rnd.randrange(span)) for _ in range(rows)]
    return [*out, *out[:50]]


@pytest.mark.parametrize("chunk_s", [7, 86_400])
def test_next_items_with_ties_and_repeated_rows(spark, chunk_s):
    rows = made_up_actions(1, span=300)
    views = {}
    for user, item, _, behavior, t in set(rows):
        if behavior == "pv" and item is not None:
            views.setdefault(user, set()).add((t, item))
    moves = Counter()
    for seen in map(sorted, views.values()):
        moves.update((a[1], b[1]) for a, b in zip(seen, seen[1:]) if a[1] != b[1] and b[0] - a[0] <= 4)
    want = []
    for item in (1, 2, 3, 4):
        best = sorted((-n, b) for (a, b), n in moves.items() if a == item)[:2]
        want += [(item, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    got = next_items(spark.createDataFrame(rows, ACTIONS), n=2, max_gap_s=4, chunk_s=chunk_s)
    assert sorted(map(tuple, got.collect())) == want and len(want) == 8


def test_retention_starts_with_the_whole_cohort(spark):
    rows = [(1, DAY), (1, DAY + 5), (1, DAY + 86_400), (2, DAY + 86_399), (3, DAY + 86_400), (3, DAY + 3 * 86_400), (1, DAY + 3 * 86_400),
            (4, 0), (4, 4_102_444_800), (2, 5)]
    got = daily_retention(spark.createDataFrame([(u, None, None, None, t) for u, t in rows], ACTIONS)).collect()
    assert sorted((r.cohort_day.day, r.days_later, r.users, r.cohort_users) for r in got) == [
        (2, 0, 2, 2), (2, 1, 1, 2), (2, 3, 1, 2), (3, 0, 1, 1), (3, 2, 1, 1)]


def test_funnel_steps_follow_each_other(spark):
    rows = [(1, "pv", 5), (1, "cart", 5), (1, "buy", 5),  # all in one second
            (2, "cart", 1), (2, "pv", 2), (2, "buy", 3),  # the cart came before the view
            (3, "pv", 1), (3, "buy", 2), (3, "cart", 3),  # bought before the cart
            (4, "cart", 1), (4, "pv", 2), (4, "buy", 3), (4, "cart", 4), (4, "buy", 9), (5, "PV", 1), (5, "buy", 2)]
    got = purchase_funnel(spark.createDataFrame([(u, None, 7, b, DAY + t) for u, b, t in rows] + [(6, 1, None, "pv", DAY)], ACTIONS)).collect()
    assert list(map(tuple, got)) == [(7, 4, 3, 2)]


def test_purchases_are_credited_to_the_latest_click(spark):
    rnd = random.Random(4)
    clicks = [(rnd.randrange(5), rnd.randrange(4), DAY + rnd.randrange(400)) for _ in range(60)] + [(9, 9, DAY)]
    clicks += clicks[:10]
    actions = made_up_actions(5, users=6, span=500)
    credit = Counter()
    for user, _, _, behavior, t in actions:
        before = [(-s, ad) for u, ad, s in clicks if u == user and t - 20 <= s <= t]
        if behavior == "buy" and before:
            credit[min(before)[1], user] += 1
    want = [(ad, sum(c[1] == ad for c in clicks), len({c[0] for c in clicks if c[1] == ad}), sum(n for (a, _), n in credit.items() if a == ad),
             sum(a == ad for a, _ in credit)) for ad in (0, 1, 2, 3, 9)]
    table = spark.createDataFrame(clicks, "user_id bigint, ad_id bigint, epoch_s bigint")
    got = purchases_by_ad(table, spark.createDataFrame(actions, ACTIONS), window_s=20, chunk_s=60)
    assert sorted(map(tuple, got.collect())) == want and sum(credit.values()) > 10
