"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for each id of a link, the smallest id that links reach from it.

    `links` has two columns of longs; direction, repeats and loops do not
    matter. Every round hangs all neighbours of an id on the smallest of them,
    first the larger and then the smaller neighbours, until all links lead
    straight to the smallest id. A hot id's links are combined before they
    travel and its join can be split, so no task holds a whole neighbourhood.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after = stored(down.where("a != b").distinct(), "links")
        # done when every id has one link, and no id is both below one link and above another
        tops = after.select(F.col("b").alias("a")).distinct()
        if after.groupBy("a").count().where("count > 1").isEmpty() and after.join(tops, "a", "left_semi").isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).union(tops.select("a", "a"))
        now = after
