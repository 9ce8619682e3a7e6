"""Ad-click analyses: per-province windows, daily caps and blacklists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.eventtime import utc_day
from eventide.functions.parsing import normalized_word
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_counts

PAIR_DAY = ["user_id", "ad_id", "day"]


def with_province_key(clicks: DataFrame) -> DataFrame:
    """province trimmed and lower-cased; null stays null and groups as a value."""
    return clicks.withColumn("province", normalized_word("province"))


def clicks_by_province_sliding(clicks: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    keyed = with_province_key(clicks).select("province", "epoch_s")
    return sliding_counts(keyed, ["province"], "epoch_s", size_s, slide_s, "clicks")


def _with_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("day", utc_day("epoch_s"))


def _crossings(days: DataFrame, cap: int) -> DataFrame:
    """Pairs and days with more than cap clicks: clicks, cut_s and room.

    cut_s is the second of click number cap + 1, and room is how many clicks of
    that second still fit under the cap. Clicks are counted per second first, so
    a pair and day brings at most 86,400 rows to its window, whatever the cap.
    """
    seconds = days.groupBy(*PAIR_DAY, "epoch_s").agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy(*PAIR_DAY)
    upto = F.sum("n").over(pair.orderBy(F.asc_nulls_first("epoch_s")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (seconds.withColumns({"upto": upto, "clicks": F.sum("n").over(pair)})
            .filter((F.col("upto") > cap) & (F.col("upto") - F.col("n") <= cap))
            .select(*PAIR_DAY, "clicks", F.col("epoch_s").alias("cut_s"), (F.lit(cap) - F.col("upto") + F.col("n")).alias("room")))


def blacklist(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """(user_id, ad_id, day) with more than cap clicks: clicks and blocked_at_s.

    blocked_at_s is the time of click number cap + 1 in time order.
    """
    return _crossings(_with_day(clicks), cap).select(*PAIR_DAY, "clicks", F.col("cut_s").alias("blocked_at_s"))


def _split_at_cap(clicks: DataFrame, cap: int, order: Sequence[str] = ("province", "city")) -> tuple[DataFrame, DataFrame]:
    """The clicks under the cap and those beyond it, by time and then `order`.

    Only the clicks of the second in which a pair crosses the cap are ranked.
    """
    cols = clicks.columns
    days = _with_day(clicks)
    cut = _crossings(days, cap).select(*[F.col(c).alias(f"_{c}") for c in PAIR_DAY], "cut_s", "room")
    same_pair = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAIR_DAY])
    placed = days.join(cut, same_pair, "left")
    at_cut = F.col("room").isNotNull() & F.col("epoch_s").eqNullSafe(F.col("cut_s"))
    # rows that tie in the hash as well are equal, so both sides split them alike
    by = [*[F.asc_nulls_first(c) for c in order], F.xxhash64(*cols)]
    ranked = placed.filter(at_cut).withColumn("_k", F.row_number().over(Window.partitionBy(*PAIR_DAY).orderBy(*by)))
    under = placed.filter(F.col("room").isNull() | (F.col("epoch_s") < F.col("cut_s"))).select(*cols)
    beyond = placed.filter(F.col("epoch_s") > F.col("cut_s")).select(*cols)
    return (under.unionByName(ranked.filter(F.col("_k") <= F.col("room")).select(*cols)),
            beyond.unionByName(ranked.filter(F.col("_k") > F.col("room")).select(*cols)))


def capped(clicks: DataFrame, cap: int = 100, order: Sequence[str] = ("province", "city")) -> DataFrame:
    """The first cap clicks of each (user_id, ad_id, UTC day), by time and then `order`."""
    return _split_at_cap(clicks, cap, order)[0]


def capped_excess(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """The clicks that `capped` drops, as a side output (input columns)."""
    return _split_at_cap(clicks, cap)[1]


def top_ads_daily_by_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    counts = (with_province_key(_with_day(clicks))
              .groupBy("day", "province", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    return (top_n(counts, ["day", "province"], [F.desc("clicks"), F.asc("ad_id")], n)
            .select("day", "province", "rank", "ad_id", "clicks"))
