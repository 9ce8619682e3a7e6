"""Streaming jobs on hand-made inputs with a fixed micro-batch layout."""

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators.orders import orphan_payments, pay_timeouts
from eventide.sinks.tables import committed_attempt, read_batches
from eventide.streaming import shop as live_shop
from eventide.streaming.live import run_hot_items
from tests.test_tracks import report
T0 = 1511658000  # 2017-11-26 01:00:00 UTC, a five-minute boundary
END = 4102444799  # 2099-12-31 23:59:59 UTC: closes every window


def write_batches(spark, folder, batches, schema):
    """Write each list of rows as one file, oldest first, so each becomes one micro-batch."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    target = Path(folder)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target)
    for i, rows in enumerate(batches):
        piece = f"{folder}_pieces/{uuid.uuid4().hex}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(piece)
        for status in fs.listStatus(Path(piece)):
            if status.getPath().getName().endswith(".parquet"):
                dest = Path(target, f"part-{i:05d}.parquet")
                fs.rename(status.getPath(), dest)
                fs.setTimes(dest, 1_000_000_000_000 + i * 1000, 1_000_000_000_000 + i * 1000)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


LINE_SCHEMA = "line_no bigint, value string"


def late_view_log(spark, folder):
    # A view, a line thirty minutes later, then (two batches on, once the windows
    # up to that time have been emitted) a view one minute after the first.
    batches = [
        [(1, f"1,7,1,pv,{T0}")],
        [(2, f"2,8,1,fav,{T0 + 1800}")],
        [(3, f"3,8,1,fav,{T0 + 1800}")],
        [(4, f"4,7,1,pv,{T0 + 60}")],
        [(5, f"0,0,0,end,{END}")],
        [(6, f"0,0,0,end,{END}")],
    ]
    return write_batches(spark, folder, batches, LINE_SCHEMA)


def add_batches(spark, folder, batches, schema, first=0):
    """Add files to a source that an earlier run of a query has read."""
    write_batches(spark, f"{folder}-{first}", [*[[]] * first, *batches], schema)
    fs_move(spark, f"{folder}-{first}", folder, first)


def fs_move(spark, source, folder, first):
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(Path(folder))
    for status in sorted(fs.listStatus(Path(source)), key=lambda f: f.getPath().getName()):
        name = status.getPath().getName()
        if name.startswith("part-") and int(name[5:10]) >= first:
            fs.rename(status.getPath(), Path(folder, name))


def kept_rows(spark, checkpoint, batch_id):
    """What a sliding count keeps after a micro-batch: (bucket, item_id, n)."""
    rows = spark.read.parquet(committed_attempt(spark, f"{checkpoint}/open_windows/batch_id={batch_id}"))
    return sorted(((r.bucket, r.item_id, r.n) for r in rows.collect()), key=str)


def test_hot_items_job_keeps_one_row_per_slide_and_item(spark, scratch):
    # Made-up log lines as text files.
    spark.createDataFrame([(f"{u},10,7,pv,{T0 + u}",) for u in range(50)], "value string").coalesce(1).write.text(f"{scratch}/in")
    run_hot_items(spark, f"{scratch}/in", f"{scratch}/out", once=True)
    assert kept_rows(spark, f"{scratch}/out/_checkpoints/rankings", 0) == [(T0 // 300, 10, 50)]


def test_live_hot_items_job_resumes_and_writes_each_report_once(spark, scratch):
    # Made-up log lines as text files; the second run finds new files.
    first = [f"1,10,7,pv,{T0}", f"2,10,7,pv,{T0 + 299}", "not a line", f"3,20,8,pv,{T0 + 299}"]
    spark.createDataFrame([(v,) for v in first], "value string").coalesce(1).write.text(f"{scratch}/in")
    run_hot_items(spark, f"{scratch}/in", f"{scratch}/out", once=True)
    second = [f"9,20,8,pv,{T0 + 300}", f"0,0,0,end,{END}"]
    spark.createDataFrame([(v,) for v in second], "value string").coalesce(1).write.mode("append").text(f"{scratch}/in")
    run_hot_items(spark, f"{scratch}/in", f"{scratch}/out", once=True)
    reports = read_batches(spark, f"{scratch}/out/reports").collect()
    assert len({r.window_end_ms for r in reports}) == len(reports) == 13
    text = {r.window_end_ms: r.report for r in reports}
    assert text[(T0 + 300) * 1000].startswith("窗口结束时间：2017-11-26 01:05:00.0\nNO1: \t商品ID = 10\t热门度 = 2\nNO2: \t商品ID = 20\t热门度 = 1\n\n===")
    assert "NO1: \t商品ID = 10\t热门度 = 2\nNO2: \t商品ID = 20\t热门度 = 2\n" in text[(T0 + 600) * 1000]
    assert [r.value for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == ["not a line"]


DAY = 86_400


def test_a_receipt_after_the_state_is_gone_is_too_far(spark):
    # Made-up reports of a match stream: t1's receipt came two days after its payment.
    reported = spark.createDataFrame([
        ("t1", T0, None, None, "no_receipt"), ("t1", None, T0 + 172_800, "card", "no_payment"),
        ("t2", T0, None, None, "no_receipt"), ("t3", T0, T0 + 5, "card", "matched")], live_shop.MATCH_SCHEMA)
    got = {tuple(r) for r in live_shop.final_matches(reported).collect()}
    assert got == {("t1", T0, T0 + 172_800, "card", "too_far"), ("t2", T0, None, None, "no_receipt"), ("t3", T0, T0 + 5, "card", "matched")}


# Made-up rows of 2000 keys each: (stream, rows, schema, how many rows it reports).
MANY_KEYS = {
    "clicks": (lambda rows: live_shop.click_blacklist_stream(rows, cap=2), [(i, 7, T0 + k) for i in range(2000) for k in (0, 1, 2)],
               "user_id bigint, ad_id bigint, epoch_s bigint", 2000),
    "logins": (live_shop.login_alert_stream, [(i, "fail", T0 + k) for i in range(2000) for k in (0, 1)],
               "user_id bigint, outcome string, epoch_s bigint", 2000),
    "orders": (live_shop.order_timeout_stream, [(i, "create", None, T0) for i in range(2000)],
               "order_id bigint, action string, tx_id string, epoch_s bigint", 2000),
    "receipts": (lambda rows: live_shop.receipt_match_stream(rows, rows.select("tx_id", "epoch_s", F.lit("card").alias("channel"))),
                 [(i, "pay", f"t{i}", T0) for i in range(2000)], "order_id bigint, action string, tx_id string, epoch_s bigint", 2000),
}
