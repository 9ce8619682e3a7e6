"""Commit-once folders and versioned tables: reruns add nothing, nothing is deleted."""

import glob
import os

from eventide.sinks.tables import (commit_once, read_batches, read_latest, replace_keys, upsert_latest,
                                   write_batch)


def test_commit_once_writes_a_folder_only_once(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert commit_once(df, f"{scratch}/t") is True
    assert commit_once(df.limit(1), f"{scratch}/t") is False
    write = write_batch(f"{scratch}/batches")
    write(df, 0)
    write(df, 0)  # a replayed batch
    write(df.limit(1), 1)
    assert sorted(tuple(r) for r in read_batches(spark, f"{scratch}/batches").collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_versions_replace_keys_and_keep_history(spark, scratch):
    first = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    replace_keys(first, f"{scratch}/t", ["k"])
    replace_keys(spark.createDataFrame([(2, 21), (3, 30)], "k bigint, v bigint"), f"{scratch}/t", ["k"])
    assert sorted(tuple(r) for r in read_latest(spark, f"{scratch}/t").collect()) == [(1, 10), (2, 21), (3, 30)]
    assert len(glob.glob(os.path.join(scratch, "t", "version-*"))) == 2
    # An unfinished version (no success marker) is never read.
    os.makedirs(os.path.join(scratch, "t", "version-999999999999999-unfinished"))
    assert read_latest(spark, f"{scratch}/t").count() == 3


def test_upsert_never_moves_back(spark, scratch):
    newer = spark.createDataFrame([("a", 5, "x")], "key string, seq bigint, val string")
    older = spark.createDataFrame([("a", 3, "y"), ("b", 1, "z")], "key string, seq bigint, val string")
    upsert_latest(newer, f"{scratch}/p", ["key"], "seq")
    upsert_latest(older, f"{scratch}/p", ["key"], "seq")
    upsert_latest(older, f"{scratch}/p", ["key"], "seq")
    got = sorted(tuple(r) for r in read_latest(spark, f"{scratch}/p").collect())
    assert got == [("a", 5, "x"), ("b", 1, "z")]
