"""Approximate jobs stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import shop


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_visitors_sketch_error(spark, tables_root, dataset):
    tables = f"{tables_root}/{dataset}"
    approx = shop.unique_visitors_hourly_approx(spark, tables).withColumnRenamed("visitors", "est")
    exact = shop.unique_visitors_hourly(spark, tables)
    rows = exact.join(approx, "window_end_ms", "full_outer").collect()
    assert all(r.est is not None and r.visitors is not None for r in rows)
    for r in rows:
        assert abs(r.est - r.visitors) <= 0.15 * r.visitors
        if r.visitors <= 100:
            assert abs(r.est - r.visitors) <= 2
    close = sum(1 for r in rows if abs(r.est - r.visitors) <= 0.05 * r.visitors)
    assert close >= 0.95 * len(rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_hot_items_error(spark, tables_root, dataset):
    tables = f"{tables_root}/{dataset}"
    approx = shop.hot_items_topn_approx(spark, tables).collect()
    counts = shop.item_views_sliding(spark, tables)
    totals = {r.window_end_ms: r.t for r in counts.groupBy("window_end_ms").agg(F.sum("views").alias("t")).collect()}
    exact, by_window = {}, {}
    for r in counts.collect():
        exact[(r.window_end_ms, r.item_id)] = r.views
        by_window.setdefault(r.window_end_ms, []).append((r.item_id, r.views))
    fifth = {r.window_end_ms: r.views for r in shop.hot_items_topn(spark, tables).filter("rank = 5").collect()}
    listed = {}
    for r in approx:
        listed.setdefault(r.window_end_ms, []).append(r)
    assert set(listed) == set(totals)
    for w, ranked in listed.items():
        e = 0.001 * totals[w]
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert len({r.item_id for r in ranked}) == len(ranked)
        c5 = fifth.get(w, 0)
        for r in ranked:
            true = exact.get((w, r.item_id), 0)
            assert true - e <= r.views <= true + e
            assert true >= c5 - 2 * e
        names = {r.item_id for r in ranked}
        for item, v in by_window[w]:
            if v > c5 + 2 * e:
                assert item in names
