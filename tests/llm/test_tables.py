"""Intermediate tables."""

import time

from pyspark.sql import functions as F

from eventide.llm.tables import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle")}


def test_shuffle_files_of_a_stored_table_are_removed(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(1000).groupBy(F.col("id") % 100).count(), "counts")
    deadline = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left and table.count() == 100 and spark.conf.get(SHUFFLE_CLEANUP) == setting
