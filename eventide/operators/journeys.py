"""What users do next: moves between items, later visits, steps to a purchase, ads before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.eventtime import utc_day
from eventide.operators.ranking import top_n
from eventide.operators.scans import last_non_null, previous_row
from eventide.operators.traffic import is_page_view
from eventide.sources.behavior_log import MAX_EPOCH_S, MIN_EPOCH_S

DAY_S = 86_400


def next_items(actions: DataFrame, n: int = 5, max_gap_s: int = 1800, chunk_s: int = DAY_S) -> DataFrame:
    """The n items that users most often view right after each item: item_id, rank, next_item_id, moves.

    A user's views are ordered by time and item. Two neighbouring views of
    different items at most max_gap_s apart are a move. The neighbours are found
    by a chunked scan, so one very active user is spread over many tasks.
    """
    views = actions.filter(is_page_view() & F.col("item_id").isNotNull()).select("user_id", "epoch_s", "item_id").distinct()
    pairs = previous_row(views, ["user_id"], "epoch_s", ["epoch_s", "item_id"], chunk_size=chunk_s, then=["item_id"])
    moves = (pairs.filter((F.col("prev_item_id") != F.col("item_id")) & (F.col("epoch_s") - F.col("prev_epoch_s") <= max_gap_s))
             .groupBy(F.col("prev_item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).agg(F.count(F.lit(1)).alias("moves")))
    return (top_n(moves, ["item_id"], [F.desc("moves"), F.asc("next_item_id")], n)
            .select("item_id", "rank", "next_item_id", "moves"))


def daily_retention(actions: DataFrame) -> DataFrame:
    """How many users of each day's cohort come back later: cohort_day, days_later, users, cohort_users.

    A user belongs to the day of their earliest row. Times outside the valid
    range of the behaviour log are ignored. A user brings one row per active day
    to the window, however active they are.
    """
    valid = (F.col("epoch_s") >= MIN_EPOCH_S) & (F.col("epoch_s") < MAX_EPOCH_S)
    days = actions.filter(valid).select("user_id", utc_day("epoch_s").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    counts = (days.withColumn("cohort_day", cohort)
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users")))
    # everyone is there on the first day
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", size)


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Users per category who view, then put something in the cart, then buy: category_id, viewers, carters, buyers.

    Each step must not come before the one it follows; the same second is in order.
    """
    valid = (F.col("epoch_s") >= MIN_EPOCH_S) & (F.col("epoch_s") <= MAX_EPOCH_S) & F.col("category_id").isNotNull()
    rows = actions.filter(valid & F.col("behavior").isin("pv", "cart", "buy")).select("category_id", "user_id", "behavior", "epoch_s")
    keys = ["category_id", "user_id"]

    def first(step: DataFrame, name: str) -> DataFrame:
        return step.groupBy(*keys).agg(F.min("epoch_s").alias(name))

    viewed = first(rows.filter(F.col("behavior") == "pv"), "viewed_s")
    carted = first(rows.filter(F.col("behavior") == "cart").join(viewed, keys).filter(F.col("epoch_s") >= F.col("viewed_s")), "carted_s")
    bought = first(rows.filter(F.col("behavior") == "buy").join(carted, keys).filter(F.col("epoch_s") >= F.col("carted_s")), "bought_s")
    return (viewed.join(carted, keys, "left").join(bought, keys, "left").groupBy("category_id")
            .agg(F.count("viewed_s").alias("viewers"), F.count("carted_s").alias("carters"), F.count("bought_s").alias("buyers")))


def purchases_by_ad(clicks: DataFrame, actions: DataFrame, window_s: int = DAY_S, chunk_s: int = DAY_S) -> DataFrame:
    """Credit each purchase to its buyer's latest ad click at most window_s before: ad_id, clicks, clickers, purchases, buyers.

    Clicks and purchases are reduced to one row per user and second, and a
    chunked scan carries the latest click to each purchase.
    """
    ads = clicks.groupBy("user_id", "epoch_s").agg(F.min("ad_id").alias("ad_id"), F.lit(0).cast("bigint").alias("buys"))
    buys = (actions.filter(F.col("behavior") == "buy").groupBy("user_id", "epoch_s")
            .agg(F.lit(None).cast("bigint").alias("ad_id"), F.count(F.lit(1)).alias("buys")))
    seconds = ads.unionByName(buys).groupBy("user_id", "epoch_s").agg(F.max("ad_id").alias("ad_id"), F.sum("buys").alias("buys"))
    seconds = seconds.withColumn("click", F.when(F.col("ad_id").isNotNull(), F.struct("epoch_s", "ad_id")))
    credited = (last_non_null(seconds, ["user_id"], "epoch_s", ["click"], suffix="_last", chunk_size=chunk_s)
                .filter((F.col("buys") > 0) & (F.col("epoch_s") - F.col("click_last.epoch_s") <= window_s))
                .groupBy(F.col("click_last.ad_id").alias("ad_id"), "user_id").agg(F.sum("buys").alias("buys"))
                .groupBy("ad_id").agg(F.sum("buys").alias("purchases"), F.count(F.lit(1)).alias("buyers")))
    clicked = (clicks.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("ad_id").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("clickers")))
    none = F.lit(0).cast("bigint")
    return (clicked.join(credited, "ad_id", "left")
            .select("ad_id", "clicks", "clickers", F.coalesce("purchases", none).alias("purchases"), F.coalesce("buyers", none).alias("buyers")))
