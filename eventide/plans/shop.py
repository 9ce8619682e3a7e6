"""Batch jobs over the typed shop activity log (`user_actions`).

Each public job is a function of (spark, tables_dir) returning a DataFrame;
keyword parameters default to the live jobs' settings: one
hour windows sliding by five minutes, five items per ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.eventtime import bucket_index, format_window_end, utc_day
from eventide.operators import journeys
from eventide.operators.ranking import rank_changes, top_n, top_n_sliding
from eventide.operators.sessions import gap_sessions
from eventide.operators.traffic import (hourly_distinct_users, hourly_distinct_users_sketch,
                                        hourly_totals, is_page_view, page_view_events,
                                        salted_hourly_partials)
from eventide.operators.windows import expand_buckets, sliding_counts, tumbling_counts
from eventide.session import use_utc
from eventide.sources.tables import read_table

WINDOW_S = 3600
SLIDE_S = 300
TOP_N = 5

# Leaderboard labels: "window end time", "item ID", "popularity".
REPORT_HEADER = "窗口结束时间："
REPORT_ITEM_LABEL = "商品ID = "
REPORT_COUNT_LABEL = "热门度 = "
REPORT_RULE = "=" * 34


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_actions")


def _item_views(actions: DataFrame) -> DataFrame:
    return actions.filter(is_page_view() & F.col("item_id").isNotNull()).select("item_id", "epoch_s")


# ---------------------------------------------------------------- building blocks

def item_views_sliding_of(views: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Per (window_end_ms, item_id) view counts from rows with item_id, epoch_s."""
    return sliding_counts(views, ["item_id"], "epoch_s", size_s, slide_s, "views")


def hot_items_of(views: DataFrame, n: int = TOP_N, size_s: int = WINDOW_S,
                 slide_s: int = SLIDE_S) -> DataFrame:
    """Top-n items per sliding window: window_end_ms, rank, item_id, views."""
    return top_n_sliding(views, "item_id", n, size_s, slide_s)


def leaderboard_text(ranking: DataFrame, tz: str = "UTC", header: str = REPORT_HEADER,
                     item_label: str = REPORT_ITEM_LABEL, count_label: str = REPORT_COUNT_LABEL) -> DataFrame:
    """One printable text per window from a ranking (at most N rows per window)."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "item_id", "views")))

    def line(e):
        return F.format_string("NO%d: \t%s%d\t%s%d\n", e["rank"], F.lit(item_label), e["item_id"],
                               F.lit(count_label), e["views"])

    body = F.array_join(F.transform(F.col("entries"), line), "")
    report = F.concat(F.lit(header), format_window_end("window_end_ms", tz), F.lit("\n"), body,
                      F.lit("\n" + REPORT_RULE + "\n\n"))
    return (ranking.groupBy("window_end_ms").agg(entries.alias("entries"))
            .select("window_end_ms", report.alias("report")))


# ---------------------------------------------------------------- jobs

def page_view_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the page views, with their event timestamp `ts`."""
    return page_view_events(_actions(spark, tables_dir))


def behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (item_id, behavior) as stored; nulls form their own groups."""
    return (_actions(spark, tables_dir).groupBy("item_id", "behavior")
            .agg(F.count(F.lit(1)).alias("n")))


def item_views_sliding(spark: SparkSession, tables_dir: str, size_s: int = WINDOW_S,
                       slide_s: int = SLIDE_S) -> DataFrame:
    """Views per item in one-hour windows sliding by five minutes."""
    return item_views_sliding_of(_item_views(_actions(spark, tables_dir)), size_s, slide_s)


def hot_items_topn(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The n most viewed items of every sliding hour (ties by lower item_id)."""
    return hot_items_of(_item_views(_actions(spark, tables_dir)), n)


def page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-wide views per tumbling hour."""
    actions = _actions(spark, tables_dir)
    return hourly_totals(actions.filter(is_page_view()).select("epoch_s"))


def page_views_salted_partials(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Hourly view counts spread over `buckets` salts (first stage of a global count)."""
    actions = _actions(spark, tables_dir)
    return salted_hourly_partials(actions.filter(is_page_view()), buckets)


def behavior_mix_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per behaviour value as stored, per tumbling hour."""
    return tumbling_counts(_actions(spark, tables_dir), ["behavior"], "epoch_s", WINDOW_S, "n")


def unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewing users per hour, exact."""
    return hourly_distinct_users(_actions(spark, tables_dir).filter(is_page_view()))


def unique_visitors_hourly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewing users per hour from a fixed-size sketch per hour."""
    return hourly_distinct_users_sketch(_actions(spark, tables_dir).filter(is_page_view()))


def hot_categories_topn(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The n most viewed categories of every sliding hour."""
    views = (_actions(spark, tables_dir)
             .filter(is_page_view() & F.col("category_id").isNotNull()).select("category_id", "epoch_s"))
    return top_n_sliding(views, "category_id", n, WINDOW_S, SLIDE_S)


def hot_items_per_category_daily(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n most viewed items of each category per UTC day."""
    views = _actions(spark, tables_dir).filter(
        is_page_view() & F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
    counts = (views.groupBy(utc_day("epoch_s").alias("day"), "category_id", "item_id")
              .agg(F.count(F.lit(1)).alias("views")))
    return (top_n(counts, ["day", "category_id"], [F.desc("views"), F.asc("item_id")], n)
            .select("day", "category_id", "rank", "item_id", "views"))


def hot_items_daily_topn(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most viewed items per UTC day."""
    views = _item_views(_actions(spark, tables_dir))
    counts = views.groupBy(utc_day("epoch_s").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    return (top_n(counts, ["day"], [F.desc("views"), F.asc("item_id")], n)
            .select("day", "rank", "item_id", "views"))


def hot_items_report_text(spark: SparkSession, tables_dir: str, tz: str = "UTC",
                          header: str = REPORT_HEADER, item_label: str = REPORT_ITEM_LABEL,
                          count_label: str = REPORT_COUNT_LABEL) -> DataFrame:
    """One leaderboard text per sliding window."""
    ranking = hot_items_of(_item_views(_actions(spark, tables_dir)))
    return leaderboard_text(ranking, tz, header, item_label, count_label)


def hot_items_rank_changes(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Items entering or leaving the top n between consecutive sliding windows."""
    ranking = hot_items_of(_item_views(_actions(spark, tables_dir)), n)
    return rank_changes(ranking, SLIDE_S * 1000)


def hot_items_topn_approx(spark: SparkSession, tables_dir: str, n: int = TOP_N,
                          max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate top-n items per sliding window with bounded memory per window.

    A frequent-items sketch is built per five-minute bucket (map-side
    partial aggregation keeps a hot item to one counter per task), each
    bucket sketch is sent to the twelve windows containing it, and the
    twelve sketches of a window are merged. Memory per window is the sketch
    size, however many distinct items there are.
    """
    views = _item_views(_actions(spark, tables_dir))
    sketches = (views.groupBy(bucket_index("epoch_s", SLIDE_S).alias("bucket"))
                .agg(F.expr(f"approx_top_k_accumulate(item_id, {int(max_items_tracked)})").alias("sketch")))
    per_window = (expand_buckets(sketches, WINDOW_S, SLIDE_S)
                  .groupBy("window_end_ms")
                  .agg(F.expr(f"approx_top_k_combine(sketch, {int(max_items_tracked)})").alias("sketch")))
    # Ask for a few more than n so that ties at the cut are re-ranked by item_id.
    top = per_window.select("window_end_ms", F.explode(
        F.expr(f"approx_top_k_estimate(sketch, {int(n) * 2})")).alias("e"))
    flat = top.select("window_end_ms", F.col("e.item").cast("bigint").alias("item_id"),
                      F.col("e.count").cast("bigint").alias("views"))
    return (top_n(flat, ["window_end_ms"], [F.desc("views"), F.asc("item_id")], n)
            .select("window_end_ms", "rank", "item_id", "views"))


def item_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and item: views, carts, favourites, purchases and the purchase-per-view rate.

    Behaviour values are taken exactly as stored, as in every other shop job
    ('pv', 'cart', 'fav', 'buy'); rows with a null item_id are left out.
    buy_rate is buys / views, null for an item without views that day.
    """
    actions = _actions(spark, tables_dir).filter(F.col("item_id").isNotNull())
    b = F.col("behavior")
    counts = (actions.groupBy(utc_day("epoch_s").alias("day"), "item_id")
              .agg(F.count_if(b == "pv").alias("views"), F.count_if(b == "cart").alias("carts"),
                   F.count_if(b == "fav").alias("favs"), F.count_if(b == "buy").alias("buys")))
    rate = F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    return counts.withColumn("buy_rate", rate)


def user_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """Per user, sessions of activity split by more than gap_s seconds of silence.

    Output: user_id, start_s, end_s, actions (rows), views (exactly 'pv').
    """
    actions = _actions(spark, tables_dir)
    measures = {"actions": F.count(F.lit(1)), "views": F.count_if(is_page_view())}
    return gap_sessions(actions, ["user_id"], "epoch_s", gap_s, measures)


def next_items_topn(spark: SparkSession, tables_dir: str, n: int = TOP_N, max_gap_s: int = 1800) -> DataFrame:
    """The n items that users most often view right after each item, to recommend what to show next."""
    return journeys.next_items(_actions(spark, tables_dir), n, max_gap_s)


def user_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return journeys.daily_retention(_actions(spark, tables_dir))


def purchase_funnel_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per category who view, then put something in the cart, then buy."""
    return journeys.purchase_funnel(_actions(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over tables registered under their own names; tests compare
# each job with the statement of the same name.

_VIEWS_SQL = "SELECT * FROM user_actions WHERE behavior = 'pv'"

PAGE_VIEW_EVENTS_SQL = f"""
SELECT user_id, item_id, category_id, behavior, epoch_s, make_timestamp(epoch_s * 1000000) AS ts
FROM ({_VIEWS_SQL})
"""

BEHAVIOR_COUNTS_SQL = """
SELECT item_id, behavior, CAST(count(*) AS BIGINT) AS n FROM user_actions GROUP BY ALL
"""

ITEM_VIEWS_SLIDING_SQL = f"""
SELECT CAST((epoch_s // 300 + r.i) * 300000 AS BIGINT) AS window_end_ms, item_id,
       CAST(count(*) AS BIGINT) AS views
FROM ({_VIEWS_SQL}) v CROSS JOIN range(1, 13) AS r(i)
WHERE item_id IS NOT NULL
GROUP BY ALL
"""

HOT_ITEMS_TOPN_SQL = f"""
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rank
  FROM ({ITEM_VIEWS_SLIDING_SQL}) c)
WHERE rank <= 5
"""

PAGE_VIEWS_HOURLY_SQL = f"""
SELECT CAST((epoch_s // 3600 + 1) * 3600000 AS BIGINT) AS window_end_ms, CAST(count(*) AS BIGINT) AS views
FROM ({_VIEWS_SQL}) GROUP BY ALL
"""

BEHAVIOR_MIX_HOURLY_SQL = """
SELECT CAST((epoch_s // 3600 + 1) * 3600000 AS BIGINT) AS window_end_ms, behavior, CAST(count(*) AS BIGINT) AS n
FROM user_actions GROUP BY ALL
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
SELECT CAST((epoch_s // 3600 + 1) * 3600000 AS BIGINT) AS window_end_ms,
       CAST(count(DISTINCT user_id) AS BIGINT) AS visitors
FROM ({_VIEWS_SQL}) GROUP BY ALL
"""

HOT_CATEGORIES_TOPN_SQL = f"""
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, category_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, category_id) AS rank
  FROM (SELECT CAST((epoch_s // 300 + r.i) * 300000 AS BIGINT) AS window_end_ms, category_id,
               CAST(count(*) AS BIGINT) AS views
        FROM ({_VIEWS_SQL}) v CROSS JOIN range(1, 13) AS r(i)
        WHERE category_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

HOT_ITEMS_PER_CATEGORY_DAILY_SQL = f"""
SELECT day, category_id, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY views DESC, item_id) AS rank
  FROM (SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day, category_id, item_id,
               CAST(count(*) AS BIGINT) AS views
        FROM ({_VIEWS_SQL}) WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

HOT_ITEMS_DAILY_TOPN_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, item_id) AS rank
  FROM (SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day, item_id,
               CAST(count(*) AS BIGINT) AS views
        FROM ({_VIEWS_SQL}) WHERE item_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

HOT_ITEMS_REPORT_TEXT_SQL = f"""
SELECT window_end_ms,
       '{REPORT_HEADER}' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rank || ': ' || chr(9) || '{REPORT_ITEM_LABEL}' || item_id || chr(9)
                     || '{REPORT_COUNT_LABEL}' || views || chr(10), '' ORDER BY rank)
       || chr(10) || repeat('=', 34) || chr(10) || chr(10) AS report
FROM ({HOT_ITEMS_TOPN_SQL}) GROUP BY window_end_ms
"""

HOT_ITEMS_RANK_CHANGES_SQL = f"""
WITH r AS ({HOT_ITEMS_TOPN_SQL}),
p AS (SELECT window_end_ms + 300000 AS window_end_ms, item_id, rank FROM r)
SELECT coalesce(r.window_end_ms, p.window_end_ms) AS window_end_ms, coalesce(r.item_id, p.item_id) AS item_id,
       CASE WHEN p.item_id IS NULL THEN 'enter' ELSE 'leave' END AS change,
       CAST(coalesce(r.rank, p.rank) AS INTEGER) AS rank
FROM r FULL OUTER JOIN p ON r.window_end_ms = p.window_end_ms AND r.item_id = p.item_id
WHERE r.item_id IS NULL OR p.item_id IS NULL
"""

ITEM_CONVERSION_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day, item_id,
       CAST(count(*) FILTER (WHERE behavior = 'pv') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE behavior = 'cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE behavior = 'fav') AS BIGINT) AS favs,
       CAST(count(*) FILTER (WHERE behavior = 'buy') AS BIGINT) AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM user_actions WHERE item_id IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_SQL = """
WITH s AS (SELECT user_id, epoch_s, count(*) AS actions, count(*) FILTER (WHERE behavior = 'pv') AS views
           FROM user_actions GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(epoch_s) OVER w IS NULL OR epoch_s - lag(epoch_s) OVER w > 1800 THEN 1 ELSE 0 END AS brk
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s)),
k AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY epoch_s) AS sid FROM g)
SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, CAST(sum(actions) AS BIGINT) AS actions,
       CAST(sum(views) AS BIGINT) AS views
FROM k GROUP BY user_id, sid
"""

NEXT_ITEMS_TOPN_SQL = """
WITH v AS (SELECT DISTINCT user_id, epoch_s, item_id FROM user_actions WHERE behavior = 'pv' AND item_id IS NOT NULL),
m AS (SELECT lag(item_id) OVER w AS item_id, item_id AS next_item_id, epoch_s - lag(epoch_s) OVER w AS gap
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, item_id)),
c AS (SELECT item_id, next_item_id, CAST(count(*) AS BIGINT) AS moves FROM m
      WHERE item_id <> next_item_id AND gap <= 1800 GROUP BY ALL)
SELECT item_id, CAST(rank AS INTEGER) AS rank, next_item_id, moves FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id) AS rank FROM c)
WHERE rank <= 5
"""

USER_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, epoch_s // 86400 AS day FROM user_actions WHERE epoch_s >= 1000000000 AND epoch_s < 4102444800),
u AS (SELECT user_id, min(day) AS first FROM d GROUP BY user_id)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort_day, CAST(day - first AS INTEGER) AS days_later,
       CAST(count(*) AS BIGINT) AS users, (SELECT count(*) FROM u WHERE u.first = c.first) AS cohort_users
FROM d JOIN u AS c USING (user_id) GROUP BY first, day
"""

PURCHASE_FUNNEL_BY_CATEGORY_SQL = """
WITH a AS (SELECT category_id, user_id, behavior, epoch_s FROM user_actions
           WHERE category_id IS NOT NULL AND epoch_s BETWEEN 1000000000 AND 4102444800),
v AS (SELECT category_id, user_id, min(epoch_s) AS t FROM a WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT a.category_id, a.user_id, min(epoch_s) AS t FROM a JOIN v USING (category_id, user_id)
      WHERE behavior = 'cart' AND epoch_s >= t GROUP BY ALL),
b AS (SELECT DISTINCT a.category_id, a.user_id FROM a JOIN c USING (category_id, user_id) WHERE behavior = 'buy' AND epoch_s >= t)
SELECT category_id, count(*) AS viewers, (SELECT count(*) FROM c WHERE c.category_id = v.category_id) AS carters,
       (SELECT count(*) FROM b WHERE b.category_id = v.category_id) AS buyers
FROM v GROUP BY category_id
"""
