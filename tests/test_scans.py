"""Chunked ordered scans equal plain window functions at any chunk size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scans import last_non_null, max_before, previous_row


def frame(spark, n=400, keys=3, seed=7):
    """Made-up keyed rows with arrival orders above 2^53 and nulls among the values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        seq = (1 << 53) + rnd.randrange(0, 10_000) * 3 + i % 3
        rows.append((f"k{rnd.randrange(keys)}", seq, rnd.choice([None, rnd.randrange(100)])))
    rows = list({(k, s): (k, s, v) for k, s, v in rows}.values())
    return spark.createDataFrame(rows, "k string, seq bigint, v bigint")


@pytest.mark.parametrize("chunk", [1, 7, 100, 1 << 20])
def test_max_before(spark, chunk):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    got = max_before(df, "seq", "v", "m", ["k"], chunk)
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("chunk", [1, 13, 1 << 20])
def test_previous_row(spark, chunk):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.withColumns({"prev_seq": F.lag("seq").over(w), "prev_v": F.lag("v").over(w)})
    got = previous_row(df, ["k"], "seq", ["seq", "v"], chunk_size=chunk)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


@pytest.mark.parametrize("chunk", [1, 11, 1 << 20])
@pytest.mark.parametrize("include_current", [True, False])
def test_last_non_null(spark, chunk, include_current):
    df = frame(spark)
    end = 0 if include_current else -1
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
    want = df.withColumn("v_filled", F.last("v", ignorenulls=True).over(w))
    got = last_non_null(df, ["k"], "seq", ["v"], include_current=include_current, chunk_size=chunk)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
