"""Track filling, the speed gate and the whole cleaner."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.cleaning import fill_fields, report_rejects
from eventide.operators.gate import speed_gate
from eventide.operators.tracks import (clean_tracks, draught_band, export_lines, gap_flags, gate_only, legs_with_distance,
                                       reported_speed_flags, wkt_points)
from eventide.plans.jobs import write_track_files
from eventide.sources.vessel_reports import REPORT_FIELDS, REPORT_SCHEMA


def report(seq, time, lon, draught, eta=None, dest=None, lat="0.0", mmsi="412000001"):
    values = dict.fromkeys(REPORT_FIELDS)
    values.update(mmsi=mmsi, updatetime=f"2026-03-02 {time}", lon=lon, lat=lat, course="90", speed="10",
                  heading="511", rot="0", status="under way", draught=draught, eta=eta, dest=dest)
    return (seq, *[values[f] for f in REPORT_FIELDS])


# One made-up vessel at latitude 0, where 0.005 degrees of longitude is about 557 m.
TRACK = [
    report(1, "00:00:00", "0.000", "0", "E1", "A"),
    report(2, "00:01:00", "0.005", "9.5", "0", ""),
    report(3, "00:02:00", "1.000", "10", "E2", "B"),
    report(4, "00:03:00", "0.010", "", "", "0"),
    report(5, "00:03:00", "0.010", "0.0", None, None),
    report(6, "00:02:30", "0.010", "10", None, None),
    report(7, "00:04:00", "0.011", "abc", None, None),
    report(8, "00:05:00", "0.012", "", None, None),
]


def track(spark, rows=TRACK):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_fill_drops_unfillable_and_fills_forward(spark):
    got = {r.seq: (r.draught, r.eta, r.dest) for r in fill_fields(track(spark)).filter("kept").collect()}
    assert 1 not in got
    assert got[2] == ("9.5", "0", None)
    assert got[3] == ("10", "E2", "B")
    assert got[4] == ("10", "E2", "B")
    assert got[5] == ("0.0", "E2", "B")
    assert got[8] == ("abc", "E2", "B")


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 20])
def test_whole_cleaner_on_the_hand_made_track(spark, chunk):
    got = {r.seq: (r.draught, r.eta, r.dest) for r in clean_tracks(track(spark), chunk_size=chunk).collect()}
    assert got == {2: ("9.5", "0", None), 4: ("10", "E2", "B"), 5: ("0.0", "E2", "B")}


def test_rejects_name_the_first_failing_check(spark):
    rows = TRACK + [report(9, "00:06:00", "0.013", "5", mmsi="412000002"),
                    report(10, "bad time", "0.013", "5", mmsi="412000002"),
                    report(11, "00:07:00", "181.5", "5", mmsi="412000002")]
    filled = fill_fields(track(spark, rows)).filter("kept").drop("kept")
    got = {r.seq: r.reason for r in report_rejects(filled).collect()}
    assert got == {7: "bad_draught", 8: "bad_draught", 10: "bad_time", 11: "bad_position"}


def test_export_line_keeps_nulls_and_commas(spark):
    rows = [report(1, "00:00:00", "0.0", "5", "E1", "A,B")]
    line = export_lines(track(spark, rows)).first().line
    assert line == "412000001,2026-03-02 00:00:00,0.0,0.0,90,10,511,0,under way,null,E1,A,B,null,5"


def test_one_degree_along_the_equator(spark):
    rows = [report(1, "00:00:00", "0.0", "5"), report(2, "01:00:00", "1.0", "5")]
    hav = legs_with_distance(track(spark, rows), "haversine").first()
    flat = legs_with_distance(track(spark, rows), "planar").first()
    assert hav.elapsed_ms == 3_600_000
    assert hav.distance_m == pytest.approx(111_319.491, abs=1e-3)
    assert flat.distance_m == pytest.approx(111_194.927, abs=1e-3)


def test_one_report_dated_ahead_holds_the_anchor_over_many_chunks(spark):
    # A made-up vessel at anchor reports once a minute; its second report is dated 25 hours ahead.
    rows = [(i, 60_000 * (1500 if i == 1 else i)) for i in range(2000)]
    points = spark.createDataFrame(rows, "seq bigint, t_ms bigint").selectExpr(
        "'412000001' AS mmsi", "seq", "t_ms", "0D AS lon", "0D AS lat", "true AS eligible")
    passed = sorted(r.seq for r in speed_gate(points, chunk_size=10).collect())
    assert passed == [1, *range(1500, 2000)]


@pytest.fixture(scope="module")
def sample_reports(spark, tables_root):
    return spark.read.parquet(f"{tables_root}/sf0.01/vessel_reports.parquet")


@pytest.mark.parametrize("chunk", [1 << 10, 1 << 14])
def test_chunked_gate_equals_the_single_chunk_gate(spark, sample_reports, chunk):
    whole = {r.seq for r in gate_only(sample_reports).collect()}
    chunked = {r.seq for r in gate_only(sample_reports, chunk_size=chunk).collect()}
    assert chunked == whole
    assert len(whole) > 1000


def test_accepted_consecutive_positions_obey_the_speed_limit(spark, sample_reports):
    clean = clean_tracks(sample_reports)
    lg = legs_with_distance(clean.select("seq", *REPORT_FIELDS), "haversine")
    too_fast = lg.filter(F.col("distance_m") > F.lit(12.85 / 1000) * F.col("elapsed_ms") * (1 + 1e-9))
    assert too_fast.count() == 0


def test_gap_and_speed_flags_on_legs(spark):
    # Made-up reports one degree of longitude (60.1 sea miles) apart on the equator; the speed is in knots.
    rows = [report(1, "00:00:00", "0.0", "5"), report(2, "06:00:00", "1.0", "5"), report(3, "12:01:00", "2.0", "5"), report(4, "12:30:00", "2.0", "5"),
            report(5, "bad", "3.0", "5"), report(6, "13:00:00", "x", "5")]
    speeds = {2: "10.01", 3: "10", 4: "0", 5: "99", 6: "99"}
    rows = [tuple(speeds.get(r[0], v) if i == 1 + REPORT_FIELDS.index("speed") else v for i, v in enumerate(r)) for r in rows]
    flags = {r.seq: r.too_fast for r in reported_speed_flags(track(spark, rows)).collect()}
    assert flags == {2: True, 3: False, 4: False, 5: None, 6: None}
    gaps = {r.seq: (r.elapsed_ms, r.gap) for r in gap_flags(track(spark, rows), max_gap_hours=6).collect()}
    assert gaps == {2: (21_600_000, False), 3: (21_660_000, True), 4: (1_740_000, False), 5: (None, None), 6: (None, None)}


def test_wkt_points_keep_the_text_and_read_it_back(spark):
    rows = [report(1, "00:00:00", "1.50", "5", lat="-2"), report(2, "00:00:00", "1e1", "5"), report(3, "00:00:00", " 1", "5"), report(4, "00:00:00", None, "5")]
    got = {r.seq: (r.wkt, r.x, r.y) for r in wkt_points(track(spark, rows)).collect()}
    assert got == {1: ("POINT(1.50 -2)", 1.5, -2.0), 2: ("POINT(1e1 0.0)", 10.0, 0.0), 3: (None, None, None), 4: (None, None, None)}


def test_draught_band_includes_its_limits(spark):
    rows = [report(i, "00:00:00", "0.0", d) for i, d in enumerate(["5", "4.99", "12", "12.01", "0", "abc", None])] + [
        report(8, "00:00:00", "0.0", "5", mmsi="412000002"), report(9, "00:00:00", "0.0", "5", mmsi="412000003")]
    registry = spark.createDataFrame([("412000001", 10.0), ("412000002", 0.0), ("412000004", 10.0)], "mmsi string, max_draught double")
    got = sorted(map(tuple, draught_band(track(spark, rows), registry).collect()))
    assert got == [(0, "412000001", 5.0, 10.0), (2, "412000001", 12.0, 10.0)]


def test_vessels_of_two_similar_inputs_get_one_file_each(spark, scratch):
    # Made-up vessels; the second input differs from the first in one value.
    rows = [report(i, f"00:{i:02}:00", "0.0", "5", mmsi=f"41200000{i % 3}") for i in range(30)]
    for rows, id_ in ((rows, "one"), (rows, "one"), ([*rows[:-1], report(29, "00:29:00", "0.1", "5", mmsi="412000002")], "two")):
        write_track_files(track(spark, rows).repartition(5), f"{scratch}/tracks", id_)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = Path(scratch).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(Path(f"{scratch}/tracks/input=*/attempt-*/mmsi=*/part-*"))
    assert len(found) == 6
    text = [r.value for r in spark.read.option("lineSep", "\r\n").text(found[0].getPath().toString()).collect()]
    assert len(text) == 10 and [t.split(",")[1][14:16] for t in text] == sorted(t.split(",")[1][14:16] for t in text)
