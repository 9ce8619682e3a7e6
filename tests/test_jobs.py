"""Whole jobs write every output and can be rerun without duplicates."""

import glob
import os

from pyspark.sql import functions as F

from eventide.plans import jobs, lines, vessels
from eventide.sinks.tables import committed_attempt, read_latest


def test_hot_items_job_outputs_and_rerun(spark, tables_root, scratch):
    src = f"{tables_root}/sf0.001/behavior_lines.parquet"
    jobs.run_hot_items_job(spark, src, scratch)
    jobs.run_hot_items_job(spark, src, scratch)
    ranking = read_latest(spark, f"{scratch}/rankings").drop("window_day")
    want = lines.hot_items_from_lines(spark, f"{tables_root}/sf0.001")
    assert ranking.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(ranking.select(*want.columns)).count() == 0
    assert read_latest(spark, f"{scratch}/reports").count() == want.select("window_end_ms").distinct().count()
    stages = read_latest(spark, f"{scratch}/stages", fmt="json")
    assert {r.stage for r in stages.select("stage").distinct().collect()} == {"events", "counts", "rankings"}
    rejects = read_latest(spark, f"{scratch}/rejects")
    assert rejects.count() == lines.behavior_line_rejects(spark, f"{tables_root}/sf0.001").count()


def test_rerun_replaces_only_recomputed_windows(spark, tables_root, scratch):
    src = spark.read.parquet(f"{tables_root}/sf0.001/behavior_lines.parquet")
    part = f"{scratch}/part_input"
    src.filter(F.col("line_no") % 2 == 0).write.parquet(part)
    jobs.run_page_views_job(spark, f"{tables_root}/sf0.001/behavior_lines.parquet", f"{scratch}/out")
    before = read_latest(spark, f"{scratch}/out/hourly").count()
    jobs.run_page_views_job(spark, part, f"{scratch}/out")
    after = read_latest(spark, f"{scratch}/out/hourly")
    assert after.count() == before
    assert after.groupBy("window_end_ms").count().filter("count > 1").count() == 0


def test_track_cleaner_writes_crlf_files_once(spark, tables_root, scratch):
    src = f"{tables_root}/sf0.001/vessel_reports.parquet"
    run1 = jobs.run_track_cleaner_job(spark, src, scratch)
    run2 = jobs.run_track_cleaner_job(spark, src, scratch)
    assert run1 == run2
    want = vessels.track_export_lines(spark, f"{tables_root}/sf0.001")
    attempts = glob.glob(f"{scratch}/tracks/input=*/attempt-*")
    assert len(attempts) == 1
    committed = committed_attempt(spark, os.path.dirname(attempts[0])).replace("file:", "")
    files = glob.glob(f"{committed}/mmsi=*/part-*")
    text = {}
    for f in sorted(files):
        mmsi = f.split("mmsi=")[1].split(os.sep)[0]
        with open(f, "rb") as fh:
            text[mmsi] = text.get(mmsi, b"") + fh.read()
    expected = {}
    for r in sorted(want.collect(), key=lambda r: r.seq):
        expected[r.mmsi] = expected.get(r.mmsi, b"") + (r.line + "\r\n").encode("utf-8")
    assert text == expected


def test_latest_positions_merge_is_idempotent(spark, tables_root, scratch):
    accepted = vessels.clean_vessel_tracks(spark, f"{tables_root}/sf0.001")
    older = accepted.filter(F.col("seq") % 3 == 0)
    jobs.merge_latest_positions(spark, accepted, scratch)
    jobs.merge_latest_positions(spark, accepted, scratch)
    jobs.merge_latest_positions(spark, older, scratch)
    got = read_latest(spark, scratch)
    want = vessels.vessel_latest_positions(spark, f"{tables_root}/sf0.001")
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_click_cap_side_output(spark, tables_root, scratch):
    src = f"{tables_root}/odd/ad_clicks.parquet"
    jobs.run_click_cap_job(spark, src, scratch, cap=3)
    kept = read_latest(spark, f"{scratch}/kept").drop("day")
    excess = read_latest(spark, f"{scratch}/excess").drop("day")
    table = spark.read.parquet(src)
    assert kept.count() + excess.count() == table.count()
    assert kept.unionByName(excess).exceptAll(table).count() == 0


def test_publish_lines_to_files(spark, tables_root, scratch):
    src = f"{tables_root}/odd/behavior_lines.parquet"
    jobs.publish_lines_job(spark, src, fmt="parquet", path=scratch)
    got = spark.read.parquet(scratch)
    table = spark.read.parquet(src)
    assert got.filter(F.col("key").isNotNull() | (F.col("topic") != "testTopic")).count() == 0
    assert got.select("value").exceptAll(table.select("value")).count() == 0
    assert table.select("value").exceptAll(got.select("value")).count() == 0


def test_page_views_job_reads_raw_text(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "log.txt")
    # Made-up log text: two views in one hour, one in the next, and two bad lines.
    with open(path, "w", newline="") as fh:
        fh.write("1,10,7,pv,1511658000\n2,11,7,pv,1511658100\r\nbad line\n3,12,7,pv,1511661700\n\n")
    jobs.run_page_views_job(spark, path, f"{scratch}/out", fmt="text")
    hourly = {r.window_end_ms: r.views for r in read_latest(spark, f"{scratch}/out/hourly").collect()}
    assert hourly == {1511661600000: 1, 1511665200000: 1}
    reasons = sorted(r.reason for r in read_latest(spark, f"{scratch}/out/rejects").collect())
    assert reasons == ["bad_number", "too_few_fields", "too_few_fields"]
