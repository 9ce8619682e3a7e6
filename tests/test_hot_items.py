"""Sliding-window counts and rankings on small hand-made logs."""

import re

from pyspark.sql import functions as F

from eventide.operators.traffic import hourly_totals, is_page_view, salted_hourly_partials, total_salted_partials
from eventide.plans.shop import hot_items_of, item_views_sliding_of, leaderboard_text

# Six hand-made views around a window boundary: the end is exclusive, 'fav' is not a view.
ROWS = [
    (1, 10, 7, "pv", 1511658000),
    (2, 10, 7, "pv", 1511658299),
    (3, 20, 8, "pv", 1511658299),
    (4, 30, 8, "fav", 1511658299),
    (5, 20, 8, "pv", 1511658300),
    (6, 30, 8, "pv", 1511661600),
]
SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint"


def views(spark, rows=ROWS):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.filter(is_page_view()).select("item_id", "epoch_s")


def ranking(spark):
    return {(r.window_end_ms, r.rank): (r.item_id, r.views) for r in hot_items_of(views(spark)).collect()}


def test_end_is_exclusive_and_other_behaviours_do_not_count(spark):
    r = ranking(spark)
    assert r[(1511658300000, 1)] == (10, 2)
    assert r[(1511658300000, 2)] == (20, 1)
    assert (1511658300000, 3) not in r


def test_ties_go_to_the_lower_item(spark):
    r = ranking(spark)
    assert r[(1511658600000, 1)] == (10, 2)
    assert r[(1511658600000, 2)] == (20, 2)


def test_start_is_inclusive(spark):
    r = ranking(spark)
    assert r[(1511661900000, 1)] == (20, 1)
    assert r[(1511661900000, 2)] == (30, 1)


def test_each_view_falls_in_twelve_windows(spark):
    counts = item_views_sliding_of(views(spark)).collect()
    assert len(counts) == 37
    assert len({r.window_end_ms for r in counts}) == 24
    assert sum(r.views for r in counts) == 60


def test_hourly_totals_stand_alone(spark):
    got = {r.window_end_ms: r.views for r in hourly_totals(views(spark)).collect()}
    assert got == {1511661600000: 4, 1511665200000: 1}


def test_salted_partials_add_up_to_the_totals(spark):
    v = spark.createDataFrame(ROWS, SCHEMA).filter(is_page_view())
    for buckets in (1, 3, 16):
        partials = salted_hourly_partials(v, buckets)
        assert all(0 <= r.salt < buckets for r in partials.collect())
        total = {r.window_end_ms: r.views for r in total_salted_partials(partials).collect()}
        assert total == {1511661600000: 4, 1511665200000: 1}
    assert sorted(salted_hourly_partials(v, 16).collect()) == sorted(salted_hourly_partials(v, 16).collect())


def test_null_and_variant_behaviours_are_not_views(spark):
    rows = [(1, 1, 1, "PV", 100), (1, 1, 1, " pv", 100), (1, 1, 1, None, 100), (1, 1, 1, "pv", 100)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert df.filter(is_page_view()).count() == 1


def test_ranking_plan_limits_before_the_shuffle(spark):
    plan = hot_items_of(views(spark))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_leaderboard_layout(spark):
    text = leaderboard_text(hot_items_of(views(spark))).filter(F.col("window_end_ms") == 1511658600000).first().report
    assert text == ("窗口结束时间：2017-11-26 01:10:00.0\n"
                    "NO1: \t商品ID = 10\t热门度 = 2\n"
                    "NO2: \t商品ID = 20\t热门度 = 2\n"
                    "\n" + "=" * 34 + "\n\n")


def test_window_totals_are_not_grouped_again(spark):
    from eventide.operators.ranking import top_n_sliding
    from eventide.operators.windows import sliding_counts

    # Made-up views: item 2 is viewed twice in one slide and once two slides later.
    views = spark.createDataFrame([(1, 0), (2, 10), (2, 20), (2, 700), (3, 30)], "item_id bigint, epoch_s bigint")
    counts = sliding_counts(views, ["item_id"], "epoch_s", 900, 300, "views")
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate")
    assert sorted(tuple(r) for r in counts.collect() if r.item_id == 2) == [
        (300_000, 2, 2), (600_000, 2, 2), (900_000, 2, 3), (1_200_000, 2, 1), (1_500_000, 2, 1)]
    best = top_n_sliding(views, "item_id", 1, 900, 300)
    assert "_least" in best._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in best.collect()) == [(300_000, 1, 2, 2), (600_000, 1, 2, 2), (900_000, 1, 2, 3), (1_200_000, 1, 2, 1), (1_500_000, 1, 2, 1)]


def test_more_counts_go_to_more_tasks(spark, monkeypatch):
    from eventide.operators import windows
    from eventide.operators.ranking import top_n_sliding

    # Made-up views: 100 items, the higher the more often viewed.
    views = spark.createDataFrame([(i, 10 + k) for i in range(100) for k in range(1 + i // 50)], "item_id bigint, epoch_s bigint")
    few = sorted(tuple(r) for r in top_n_sliding(views, "item_id", 3, 900, 300).collect())
    monkeypatch.setattr(windows, "COUNTS_IN_TASK", 2)
    best = top_n_sliding(views, "item_id", 3, 900, 300)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert max(int(n) for n in re.findall(r"hashpartitioning\(item_id#\w+, (\d+)\)", plan)) > 40
    assert sorted(tuple(r) for r in best.collect()) == few == [(300_000 * w, k + 1, 50 + k, 2) for w in (1, 2, 3) for k in range(3)]


def test_leaderboards_of_long_logs_stay_the_same(spark, monkeypatch):
    from eventide.operators import windows

    # Made-up views of 60 items.
    log = spark.createDataFrame([(i, 1511658000 + i * 7) for i in range(60)] * 2, "item_id bigint, epoch_s bigint")
    few = sorted(tuple(r) for r in leaderboard_text(hot_items_of(log)).collect())
    monkeypatch.setattr(windows, "COUNTS_IN_TASK", 2)
    ranking = hot_items_of(log)
    assert "REPARTITION_BY_NUM" in ranking._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in leaderboard_text(ranking).collect()) == few


def test_counts_are_not_merged_into_fewer_tasks_than_they_need(spark, monkeypatch):
    from eventide.operators import windows

    # Made-up views of 60 items: three tasks' worth, fewer than the session's shuffle partitions.
    log = spark.createDataFrame([(i, 1511658000) for i in range(60)], "item_id bigint, epoch_s bigint")
    few = sorted(tuple(r) for r in leaderboard_text(hot_items_of(log)).collect())
    monkeypatch.setattr(windows, "COUNTS_IN_TASK", 25)
    assert "REPARTITION_BY_NUM" in hot_items_of(log)._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in leaderboard_text(hot_items_of(log)).collect()) == few
