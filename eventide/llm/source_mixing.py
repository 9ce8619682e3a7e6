"""Mix sources to target weights by Poisson replication.

Each source has a target repetition rate: its share of the target mix, times
the size of the whole mix, over its own size. Every document draws its number
of copies from a Poisson distribution with that mean. The draw inverts the
distribution at a uniform number hashed from the seed and the document, so a
rerun, a retried task or another partitioning gives the same mix. The copies
are then dealt out in a random order over all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import inner_name, small_or_shuffled, stored

#: Means above this are drawn as a sum of several independent Poisson counts.
LARGEST_MEAN = 50.0


def smoothed_weights(sizes: DataFrame, size: str = "size", power: float = 0.7) -> DataFrame:
    """Target weights proportional to a power of each source's size: small sources gain, large ones lose."""
    return sizes.withColumn("weight", F.pow(F.col(size).cast("double"), F.lit(power)))


def uniform(*parts: Column | int | str) -> Column:
    """A number in [0, 1) that depends on nothing but the given values."""
    h = F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0**-53)


def poisson_table(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ...: as far as a 53-bit uniform number can reach."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    first = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(first.alias("p"), F.array(first).alias("below")),
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["below"], F.array(F.element_at(s["below"], -1) + s["p"] * mean / k)).alias("below")))
    return steps["below"]


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, power: float = 0.7,
                     total: float = 1.0, text: str = "text", source: str = "source") -> DataFrame:
    """Per source: size in characters, weight, and mean number of copies of a document.

    `weights` names the target share of each source (any scale; sources that
    it leaves out get none); without it the shares follow `smoothed_weights`.
    `total` is the size of the mix over that of the input.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)).cast("long")).alias("size"))
    sizes = stored(sizes, "source-sizes")
    if weights is None:
        weighted = smoothed_weights(sizes, power=power)
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighted = (sizes.join(given.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
                    .drop("named").fillna(0.0, ["weight"]))
    sums = weighted.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    size_all, weight_all = float(sums[0] or 0), float(sums[1] or 0)
    if weight_all <= 0:
        return weighted.withColumn("rate", F.lit(0.0))
    # a source of empty texts adds nothing to any share; its documents stay as they are in number
    return weighted.withColumn("rate", F.when(F.col("size") > 0, F.col("weight") / weight_all * total * size_all / F.col("size"))
                               .otherwise(F.when(F.col("weight") > 0, 1.0).otherwise(0.0) if weights is not None else F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, power: float = 0.7, total: float = 1.0,
                seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                copy: str = "copy_no") -> DataFrame:
    """The mixed corpus: the input's columns and the number of the copy (from 1), in random order.

    A null source is a source of its own; a null text has size 0. Rows that
    repeat an id and text exactly draw the same count. Empty input gives an
    empty result. A column of the input named like `copy` is replaced.
    """
    rates = repetition_rates(docs, weights, power=power, total=total, text=text, source=source)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    draws = stored(rates.select(F.col("source").alias("__of"), parts.alias("__parts"),
                                poisson_table(F.col("rate") / parts).alias("__below")), "source-draws")
    docs = docs.drop(copy)
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.xxhash64(doc_id, text)
    rows = docs.select(kept.alias("__row"), F.col(source).alias("__source"), key.alias("__key"))
    counted = rows.join(small_or_shuffled(draws), F.col("__source").eqNullSafe(F.col("__of"))).withColumn(
        "__n", F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda n, part: n + F.size(
            F.filter("__below", lambda p: p <= uniform(seed, F.col("__key"), part)))))
    copies = counted.where("__n > 0").select("__row", "__key", F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("__copy"))
    dealt = copies.withColumn("__place", F.xxhash64(F.lit(seed), F.lit("place"), "__key", "__copy"))
    order = inner_name(docs, "place")
    return (dealt.select("__row.*", F.col("__copy").alias(copy), F.col("__place").alias(order))
            .repartition(order).sortWithinPartitions(order).drop(order))
