"""Batch jobs over the ad-click log (`ad_clicks`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.parsing import normalized_word
from eventide.operators import clicks as ops
from eventide.operators.journeys import purchases_by_ad
from eventide.operators.windows import tumbling_counts
from eventide.session import use_utc
from eventide.sources.tables import read_table

DAILY_CAP = 100


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "ad_clicks")


def ad_clicks_by_province_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per normalised province in one-hour windows sliding by five minutes."""
    return ops.clicks_by_province_sliding(_clicks(spark, tables_dir))


def ad_click_blacklist(spark: SparkSession, tables_dir: str, cap: int = DAILY_CAP) -> DataFrame:
    """Pairs of user and ad with more than cap clicks on a UTC day, and when they crossed it."""
    return ops.blacklist(_clicks(spark, tables_dir), cap)


def ad_clicks_capped(spark: SparkSession, tables_dir: str, cap: int = DAILY_CAP) -> DataFrame:
    """The click log with each pair's clicks per day capped at cap."""
    return ops.capped(_clicks(spark, tables_dir), cap)


def ad_clicks_excess(spark: SparkSession, tables_dir: str, cap: int = DAILY_CAP) -> DataFrame:
    """Side output of the cap: the dropped clicks, with their user and ad."""
    return ops.capped_excess(_clicks(spark, tables_dir), cap)


def hot_ads_daily_by_province(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n most clicked ads per normalised province and UTC day."""
    return ops.top_ads_daily_by_province(_clicks(spark, tables_dir), n)


def ad_clicks_hourly_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per hour, province and city, both normalised."""
    clicks = _clicks(spark, tables_dir).select(normalized_word("province").alias("province"), normalized_word("city").alias("city"), "epoch_s")
    return tumbling_counts(clicks, ["province", "city"], count_name="clicks")


def ad_purchase_attribution(spark: SparkSession, tables_dir: str, window_s: int = 86_400) -> DataFrame:
    """Clicks per ad, and the purchases of users whose latest click within window_s before was on it."""
    return purchases_by_ad(_clicks(spark, tables_dir), read_table(spark, tables_dir, "user_actions"), window_s)


# ---------------------------------------------------------------- reference SQL

AD_CLICKS_BY_PROVINCE_SLIDING_SQL = """
SELECT CAST((epoch_s // 300 + r.i) * 300000 AS BIGINT) AS window_end_ms, lower(trim(province)) AS province,
       CAST(count(*) AS BIGINT) AS clicks
FROM ad_clicks CROSS JOIN range(1, 13) AS r(i) GROUP BY ALL
"""

AD_CLICK_BLACKLIST_SQL = """
SELECT user_id, ad_id, day, CAST(count(*) AS BIGINT) AS clicks,
       max(CASE WHEN k = 101 THEN epoch_s END) AS blocked_at_s
FROM (SELECT user_id, ad_id, DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day, epoch_s,
             row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s) AS k
      FROM ad_clicks)
GROUP BY user_id, ad_id, day HAVING count(*) > 100
"""

AD_CLICKS_CAPPED_SQL = """
SELECT user_id, ad_id, province, city, epoch_s FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400
                               ORDER BY epoch_s NULLS FIRST, province NULLS FIRST, city NULLS FIRST) AS k
  FROM ad_clicks)
WHERE k <= 100
"""

HOT_ADS_DAILY_BY_PROVINCE_SQL = """
SELECT day, province, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY clicks DESC, ad_id) AS rank
  FROM (SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS day, lower(trim(province)) AS province,
               ad_id, CAST(count(*) AS BIGINT) AS clicks
        FROM ad_clicks GROUP BY ALL))
WHERE rank <= 3
"""

AD_CLICKS_HOURLY_BY_CITY_SQL = """
SELECT CAST((epoch_s // 3600 + 1) * 3600000 AS BIGINT) AS window_end_ms, lower(regexp_replace(province, '^\\s+|\\s+$', '', 'g')) AS province,
       lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, CAST(count(*) AS BIGINT) AS clicks
FROM ad_clicks GROUP BY ALL
"""

AD_PURCHASE_ATTRIBUTION_SQL = """
WITH c AS (SELECT user_id, epoch_s, min(ad_id) AS ad_id FROM ad_clicks GROUP BY ALL),
p AS (SELECT c.ad_id, b.user_id FROM (SELECT user_id, epoch_s FROM user_actions WHERE behavior = 'buy') b
      ASOF JOIN c ON b.user_id = c.user_id AND b.epoch_s >= c.epoch_s WHERE b.epoch_s - c.epoch_s <= 86400),
s AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM p GROUP BY ad_id)
SELECT a.ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers, coalesce(any_value(purchases), 0) AS purchases,
       coalesce(any_value(buyers), 0) AS buyers
FROM ad_clicks a LEFT JOIN s ON s.ad_id = a.ad_id GROUP BY a.ad_id
"""
