"""Per-vessel tracks: legs between reports, flags, the whole cleaner and
views over the cleaned track.

Reports are ordered by `seq` (arrival), not by report time. Positions are
usable when lon and lat are plain decimal numbers within [-180, 180] and
[-90, 90]; times when `updatetime` parses as 'yyyy-MM-dd HH:mm:ss' UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.eventtime import utc_day
from eventide.functions.geo import haversine_m, knots_to_m_per_ms, planar_m
from eventide.functions.parsing import is_number, strict_double
from eventide.operators.cleaning import (fill_fields, present, reject_reason, usable_time, valid_lat,
                                         valid_lon)
from eventide.operators.gate import MAX_SPEED_M_S, speed_gate
from eventide.operators.scans import DEFAULT_CHUNK, previous_row
from eventide.sources.vessel_reports import REPORT_FIELDS

HOUR_MS = 3_600_000


def with_track_values(reports: DataFrame) -> DataFrame:
    """Add t_ms (epoch ms or null), x (lon) and y (lat) as checked numbers or nulls."""
    return reports.withColumns({
        "t_ms": F.unix_millis(usable_time()),
        "x": valid_lon(),
        "y": valid_lat(),
    })


def legs(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Every report of a known vessel joined to the vessel's previous report.

    Output: mmsi, seq, prev_seq, elapsed_ms, and the positions (x, y,
    prev_x, prev_y) plus speed of the later report; first reports give no row.
    """
    known = with_track_values(reports.filter(F.col("mmsi").isNotNull()))
    withprev = previous_row(known.select("mmsi", "seq", "t_ms", "x", "y", "speed"),
                            ["mmsi"], "seq", ["seq", "t_ms", "x", "y"], chunk_size=chunk_size)
    return (withprev.filter(F.col("prev_seq").isNotNull())
            .withColumn("elapsed_ms", F.col("t_ms") - F.col("prev_t_ms")))


def _leg_distance(kind: str) -> Column:
    fn = haversine_m if kind == "haversine" else planar_m
    return fn(F.col("prev_x"), F.col("prev_y"), F.col("x"), F.col("y"))


def legs_with_distance(reports: DataFrame, kind: str = "haversine",
                       chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """mmsi, seq, prev_seq, elapsed_ms, distance_m per leg (great-circle or planar)."""
    return (legs(reports, chunk_size)
            .select("mmsi", "seq", "prev_seq", "elapsed_ms", _leg_distance(kind).alias("distance_m")))


def gap_flags(reports: DataFrame, max_gap_hours: float = 240, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Legs with gap = elapsed_ms above max_gap_hours (null when time unknown)."""
    limit = F.lit(max_gap_hours * HOUR_MS)
    return (legs(reports, chunk_size)
            .select("mmsi", "seq", "prev_seq", "elapsed_ms", (F.col("elapsed_ms") > limit).alias("gap")))


def reported_speed_flags(reports: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Legs longer than the later report's own speed (knots) allows over the elapsed time."""
    lg = legs(reports, chunk_size).withColumn("distance_m", _leg_distance("haversine"))
    allowed = knots_to_m_per_ms(strict_double("speed")) * F.col("elapsed_ms")
    return lg.select("mmsi", "seq", "prev_seq", "elapsed_ms", "distance_m",
                     (F.col("distance_m") > allowed).alias("too_fast"))


def wkt_points(reports: DataFrame) -> DataFrame:
    """seq, wkt 'POINT(lon lat)' from the stored texts, and x, y read back from it."""
    usable = is_number("lon") & is_number("lat")
    wkt = F.when(usable, F.concat(F.lit("POINT("), F.col("lon"), F.lit(" "), F.col("lat"), F.lit(")")))
    pattern = r"^POINT\((\S+) (\S+)\)$"
    return (reports.select("seq", wkt.alias("wkt"))
            .select("seq", "wkt",
                    F.when(F.col("wkt").isNotNull(), F.regexp_extract("wkt", pattern, 1).try_cast("double")).alias("x"),
                    F.when(F.col("wkt").isNotNull(), F.regexp_extract("wkt", pattern, 2).try_cast("double")).alias("y")))


def gate_only(reports: DataFrame, max_speed_m_s: float = MAX_SPEED_M_S,
              chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The speed gate alone over usable raw reports: seq, mmsi of passing ones."""
    pts = with_track_values(reports.filter(F.col("mmsi").isNotNull()))
    usable = pts.filter(F.col("t_ms").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    points = usable.select("mmsi", "seq", "t_ms", F.col("x").alias("lon"), F.col("y").alias("lat"),
                           F.lit(True).alias("eligible"))
    return speed_gate(points, max_speed_m_s, chunk_size=chunk_size).select("seq", "mmsi")


def clean_tracks(reports: DataFrame, max_speed_m_s: float = MAX_SPEED_M_S,
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The whole cleaner: fill, drop unfillable and unchecked reports, gate.

    The gate runs over all usable reports of the vessel, so its first usable
    report anchors even when the fill drops it; only kept reports that pass
    every check can pass the gate. Output: seq and the fourteen fields as filled.
    """
    filled = fill_fields(reports, chunk_size=chunk_size)
    checked = with_track_values(filled).withColumn(
        "eligible", F.col("kept") & reject_reason().isNull())
    usable = checked.filter(F.col("t_ms").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    points = usable.select("mmsi", "seq", "t_ms", F.col("x").alias("lon"), F.col("y").alias("lat"), "eligible")
    passed = speed_gate(points, max_speed_m_s, chunk_size=chunk_size).select("seq")
    return filled.filter("kept").join(passed, "seq", "left_semi").select("seq", *REPORT_FIELDS)


def export_lines(clean: DataFrame) -> DataFrame:
    """seq, mmsi and the comma-joined text line of the fourteen fields (null as 'null')."""
    line = F.array_join(F.array(*[F.col(f) for f in REPORT_FIELDS]), ",", "null")
    return clean.select("seq", "mmsi", line.alias("line"))


def latest_positions(clean: DataFrame) -> DataFrame:
    """Each vessel's accepted report with the largest seq, typed."""
    latest = F.max_by(F.struct(*[F.col(c) for c in ["seq", "updatetime", "lon", "lat", "draught",
                                                      "destination_tidied"]]), F.col("seq"))
    return (clean.groupBy("mmsi").agg(latest.alias("r"))
            .select("mmsi", F.col("r.seq").alias("seq"), usable_time("r.updatetime").alias("updatetime"),
                    strict_double("r.lon").alias("lon"), strict_double("r.lat").alias("lat"),
                    strict_double("r.draught").alias("draught"), F.col("r.destination_tidied").alias("destination_tidied")))


def accepted_legs(clean: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Legs between consecutive accepted reports: mmsi, seq, t_ms, distance_m."""
    pts = with_track_values(clean).select("mmsi", "seq", "t_ms", "x", "y", "updatetime", "destination_tidied")
    withprev = previous_row(pts, ["mmsi"], "seq", ["seq", "x", "y", "destination_tidied"], chunk_size=chunk_size)
    return withprev.filter(F.col("prev_seq").isNotNull()).withColumn("distance_m", _leg_distance("haversine"))


def daily_distance(clean: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Distance sailed per vessel and UTC day of the later report of each leg."""
    lg = accepted_legs(clean, chunk_size)
    day = utc_day(F.floor(F.col("t_ms") / 1000))
    return (lg.groupBy("mmsi", day.alias("day"))
            .agg(F.sum("distance_m").alias("distance_m"), F.count(F.lit(1)).alias("legs")))


def track_summary(reports: DataFrame, clean: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Per vessel: reports, accepted, first and last parsed time, distance sailed."""
    raw = (reports.filter(F.col("mmsi").isNotNull())
           .groupBy("mmsi")
           .agg(F.count(F.lit(1)).alias("reports"), F.min(usable_time()).alias("first_time"),
                F.max(usable_time()).alias("last_time")))
    accepted = clean.groupBy("mmsi").agg(F.count(F.lit(1)).alias("accepted"))
    dist = accepted_legs(clean, chunk_size).groupBy("mmsi").agg(F.sum("distance_m").alias("distance_m"))
    return (raw.join(accepted, "mmsi", "left").join(dist, "mmsi", "left")
            .select("mmsi", "reports", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                    "first_time", "last_time", F.coalesce("distance_m", F.lit(0.0)).alias("distance_m")))


def destination_changes(clean: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Accepted reports whose tidied destination differs from the previous accepted one."""
    lg = accepted_legs(clean, chunk_size)
    return (lg.filter(~F.col("destination_tidied").eqNullSafe(F.col("prev_destination_tidied")))
            .select("mmsi", "seq", "updatetime", F.col("prev_destination_tidied").alias("from_dest"),
                    F.col("destination_tidied").alias("to_dest")))


def draught_band(reports: DataFrame, registry: DataFrame, low: float = 0.5, high: float = 1.2) -> DataFrame:
    """Reports whose numeric draught lies in [low, high] x the registered maximum draught."""
    d = strict_double(present("draught"))
    r = reports.select("seq", "mmsi", d.alias("draught")).filter(F.col("draught").isNotNull())
    reg = registry.select("mmsi", "max_draught").filter(F.col("max_draught") > 0)
    return (r.join(reg, "mmsi", "inner")
            .filter(F.col("draught").between(F.col("max_draught") * low, F.col("max_draught") * high))
            .select("seq", "mmsi", "draught", "max_draught"))


def unknown_vessels(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Reporting vessels missing from the registry, with their report counts."""
    counts = (reports.filter(F.col("mmsi").isNotNull())
              .groupBy("mmsi").agg(F.count(F.lit(1)).alias("reports")))
    return counts.join(registry.select("mmsi"), "mmsi", "left_anti")
