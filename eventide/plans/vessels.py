"""Batch jobs over ship position reports (`vessel_reports`, `vessel_registry`).

Each job is a function of (spark, tables_dir). The cleaner's defaults are
those of the live track cleaner: a 12.85 m/s speed gate on a sphere of
radius 6,378,137 m, with draught, ETA and destination fields filled forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import cleaning, port_calls, tracks
from eventide.operators.scans import DEFAULT_CHUNK
from eventide.session import use_utc
from eventide.sources.tables import read_table
from eventide.sources.vessel_reports import REPORT_FIELDS, read_reports


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_reports(spark, tables_dir)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vessel_registry")


def vessel_reports_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with the missing-value markers of the five voyage fields as nulls."""
    return cleaning.normalize_missing(_reports(spark, tables_dir))


def fill_vessel_fields(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reports with draught and voyage fields filled forward; unfillable ones dropped."""
    return cleaning.kept_reports(_reports(spark, tables_dir), chunk_size)


def unfillable_vessel_reports(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reports dropped because the vessel has no draught yet."""
    return cleaning.unfillable(_reports(spark, tables_dir), chunk_size)


def vessel_report_rejects(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Filled reports that cannot be checked, with the first failing reason."""
    return cleaning.report_rejects(cleaning.kept_reports(_reports(spark, tables_dir), chunk_size))


def track_speed_gate(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Raw reports that pass the 12.85 m/s gate from the vessel's last accepted one."""
    return tracks.gate_only(_reports(spark, tables_dir), chunk_size=chunk_size)


def clean_vessel_tracks(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The whole cleaner: accepted reports with filled fields."""
    return tracks.clean_tracks(_reports(spark, tables_dir), chunk_size=chunk_size)


def track_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text line written to the vessel's file for each accepted report."""
    return tracks.export_lines(clean_vessel_tracks(spark, tables_dir))


def vessel_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's latest accepted position."""
    return tracks.latest_positions(clean_vessel_tracks(spark, tables_dir))


def track_legs_haversine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle length and duration of every leg between consecutive reports."""
    return tracks.legs_with_distance(_reports(spark, tables_dir), "haversine")


def track_legs_planar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-earth leg lengths between consecutive reports."""
    return tracks.legs_with_distance(_reports(spark, tables_dir), "planar")


def track_gap_flags(spark: SparkSession, tables_dir: str, max_gap_hours: float = 240) -> DataFrame:
    """Legs where the vessel stayed silent longer than max_gap_hours."""
    return tracks.gap_flags(_reports(spark, tables_dir), max_gap_hours)


def track_reported_speed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs longer than the reported speed allows."""
    return tracks.reported_speed_flags(_reports(spark, tables_dir))


def track_wkt_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions as WKT points and read back."""
    return tracks.wkt_points(_reports(spark, tables_dir))


def draught_band_filter(spark: SparkSession, tables_dir: str, low: float = 0.5, high: float = 1.2) -> DataFrame:
    """Reports whose draught lies within [low, high] x the registered maximum draught."""
    return tracks.draught_band(_reports(spark, tables_dir), _registry(spark, tables_dir), low, high)


def vessel_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance sailed per vessel and UTC day along the cleaned track."""
    return tracks.daily_distance(clean_vessel_tracks(spark, tables_dir))


def vessel_track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: raw and accepted reports, time covered, distance sailed."""
    reports = _reports(spark, tables_dir)
    return tracks.track_summary(reports, tracks.clean_tracks(reports))


def vessel_destination_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points where the cleaned track's tidied destination changes."""
    return tracks.destination_changes(clean_vessel_tracks(spark, tables_dir))


def unknown_vessel_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting vessels missing from the registry."""
    return tracks.unknown_vessels(_reports(spark, tables_dir), _registry(spark, tables_dir))


def vessel_port_calls(spark: SparkSession, tables_dir: str, radius_m: float = port_calls.STAY_RADIUS_M,
                      min_stay_s: int = port_calls.MIN_STAY_S, max_port_m: float = port_calls.MAX_PORT_M,
                      chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Stays of over an hour along the cleaned tracks of `voyage_reports`, with the nearest of the `ports`."""
    use_utc(spark)
    clean = tracks.clean_tracks(read_reports(spark, tables_dir, "voyage_reports"), chunk_size=chunk_size)
    stays = port_calls.long_stays(port_calls.track_points(clean), radius_m, min_stay_s, chunk_size)
    return port_calls.with_nearest_port(stays, read_table(spark, tables_dir, "ports"), max_port_m)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over tables registered under their own names.

_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END"


def _miss(c: str) -> str:
    return f"CASE WHEN {c} IN ('', '0') THEN NULL ELSE {c} END"


def _hav(x1: str, y1: str, x2: str, y2: str, r: float = 6378137.0) -> str:
    h = (f"(pow(sin(radians({y2} - {y1}) / 2), 2) + cos(radians({y1})) * cos(radians({y2}))"
         f" * pow(sin(radians({x2} - {x1}) / 2), 2))")
    return f"(2 * {r} * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 WHEN {h} < 0 THEN 0.0 ELSE {h} END)))"


_FIELDS = ", ".join(REPORT_FIELDS)
_T = "epoch_ms(try_strptime(updatetime, '%Y-%m-%d %H:%M:%S'))"
_X = f"(CASE WHEN ({_num('lon')}) BETWEEN -180 AND 180 THEN {_num('lon')} END)"
_Y = f"(CASE WHEN ({_num('lat')}) BETWEEN -90 AND 90 THEN {_num('lat')} END)"

VESSEL_REPORTS_NORMALIZED_SQL = f"""
SELECT seq, mmsi, updatetime, lon, lat, course, speed, heading, rot, status,
       {_miss('static_info_updatetime')} AS static_info_updatetime, {_miss('eta')} AS eta,
       {_miss('dest')} AS dest, {_miss('destination_tidied')} AS destination_tidied, {_miss('draught')} AS draught
FROM vessel_reports
"""

_FILLED_ALL_SQL = f"""
SELECT *, fd IS NOT NULL AS kept FROM (
  SELECT *, last_value(pd IGNORE NULLS) OVER (PARTITION BY mmsi ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fd
  FROM (SELECT *, {_miss('draught')} AS pd FROM vessel_reports WHERE mmsi IS NOT NULL))
"""

FILL_VESSEL_FIELDS_SQL = f"""
SELECT seq, mmsi, updatetime, lon, lat, course, speed, heading, rot, status,
       last_value({_miss('static_info_updatetime')} IGNORE NULLS) OVER w AS static_info_updatetime,
       coalesce(last_value({_miss('eta')} IGNORE NULLS) OVER w, eta) AS eta,
       last_value({_miss('dest')} IGNORE NULLS) OVER w AS dest,
       last_value({_miss('destination_tidied')} IGNORE NULLS) OVER w AS destination_tidied,
       fd AS draught
FROM ({_FILLED_ALL_SQL}) WHERE kept
WINDOW w AS (PARTITION BY mmsi ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

UNFILLABLE_VESSEL_REPORTS_SQL = f"""
SELECT seq, mmsi FROM ({_FILLED_ALL_SQL}) WHERE NOT kept
"""

VESSEL_REPORT_REJECTS_SQL = f"""
SELECT seq, mmsi, reason FROM (
  SELECT seq, mmsi,
    CASE WHEN NOT coalesce(regexp_full_match(draught, {_NUM}), false) THEN 'bad_draught'
         WHEN {_T} IS NULL THEN 'bad_time'
         WHEN {_X} IS NULL OR {_Y} IS NULL THEN 'bad_position' END AS reason
  FROM ({FILL_VESSEL_FIELDS_SQL}))
WHERE reason IS NOT NULL
"""


def _gate_sql(points_sql: str) -> str:
    """Recursive walk of each vessel's usable points carrying the anchor."""
    d = _hav("g.ax", "g.ay", "u.x", "u.y")
    ok = f"(u.eligible AND {d} <= 12.85 / 1000.0 * (u.t - g.at))"
    return f"""
WITH RECURSIVE u AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY seq) AS k FROM ({points_sql})),
g AS (
  SELECT mmsi, k, seq, t AS at, x AS ax, y AS ay, false AS passed FROM u WHERE k = 1
  UNION ALL
  SELECT u.mmsi, u.k, u.seq,
         CASE WHEN {ok} THEN u.t ELSE g.at END,
         CASE WHEN {ok} THEN u.x ELSE g.ax END,
         CASE WHEN {ok} THEN u.y ELSE g.ay END,
         {ok}
  FROM g JOIN u ON u.mmsi = g.mmsi AND u.k = g.k + 1)
SELECT seq, mmsi FROM g WHERE passed
"""


TRACK_SPEED_GATE_SQL = _gate_sql(f"""
SELECT * FROM (SELECT mmsi, seq, {_T} AS t, {_X} AS x, {_Y} AS y, true AS eligible
               FROM vessel_reports WHERE mmsi IS NOT NULL)
WHERE t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
""")

_CLEAN_GATE_SQL = _gate_sql(f"""
SELECT * FROM (
  SELECT f.mmsi, f.seq, f.t, f.x, f.y,
         f.kept AND coalesce(c.seq IS NOT NULL AND regexp_full_match(c.draught, {_NUM}), false) AS eligible
  FROM (SELECT *, {_T} AS t, {_X} AS x, {_Y} AS y FROM ({_FILLED_ALL_SQL})) f
  LEFT JOIN ({FILL_VESSEL_FIELDS_SQL}) c ON c.seq = f.seq)
WHERE t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
""")

CLEAN_VESSEL_TRACKS_SQL = f"""
SELECT c.seq, {", ".join("c." + f for f in REPORT_FIELDS)}
FROM ({FILL_VESSEL_FIELDS_SQL}) c WHERE c.seq IN (SELECT seq FROM ({_CLEAN_GATE_SQL}))
"""

TRACK_EXPORT_LINES_SQL = f"""
SELECT seq, mmsi, {" || ',' || ".join(f"coalesce({f}, 'null')" for f in REPORT_FIELDS)} AS line
FROM ({CLEAN_VESSEL_TRACKS_SQL})
"""

VESSEL_LATEST_POSITIONS_SQL = f"""
SELECT mmsi, seq, try_strptime(updatetime, '%Y-%m-%d %H:%M:%S') AS updatetime,
       {_num('lon')} AS lon, {_num('lat')} AS lat, {_num('draught')} AS draught, destination_tidied
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY seq DESC) AS k FROM ({CLEAN_VESSEL_TRACKS_SQL}))
WHERE k = 1
"""

_LEGS_SQL = f"""
SELECT * FROM (
  SELECT mmsi, seq, lag(seq) OVER w AS prev_seq, t - lag(t) OVER w AS elapsed_ms,
         x, y, lag(x) OVER w AS px, lag(y) OVER w AS py, speed
  FROM (SELECT mmsi, seq, {_T} AS t, {_X} AS x, {_Y} AS y, speed FROM vessel_reports WHERE mmsi IS NOT NULL)
  WINDOW w AS (PARTITION BY mmsi ORDER BY seq))
WHERE prev_seq IS NOT NULL
"""

TRACK_LEGS_HAVERSINE_SQL = f"""
SELECT mmsi, seq, prev_seq, elapsed_ms, {_hav('px', 'py', 'x', 'y')} AS distance_m FROM ({_LEGS_SQL})
"""

TRACK_LEGS_PLANAR_SQL = f"""
SELECT mmsi, seq, prev_seq, elapsed_ms, radians(sqrt(pow(x - px, 2) + pow(y - py, 2))) * 6371000.0 AS distance_m
FROM ({_LEGS_SQL})
"""

TRACK_GAP_FLAGS_SQL = f"""
SELECT mmsi, seq, prev_seq, elapsed_ms, elapsed_ms > 240 * 3600000 AS gap FROM ({_LEGS_SQL})
"""

TRACK_REPORTED_SPEED_FLAGS_SQL = f"""
SELECT mmsi, seq, prev_seq, elapsed_ms, {_hav('px', 'py', 'x', 'y')} AS distance_m,
       {_hav('px', 'py', 'x', 'y')} > {_num('speed')} * 1852.0 / 3600000.0 * elapsed_ms AS too_fast
FROM ({_LEGS_SQL})
"""

TRACK_WKT_POINTS_SQL = f"""
SELECT seq, wkt, CASE WHEN wkt IS NOT NULL THEN {_num('lon')} END AS x,
       CASE WHEN wkt IS NOT NULL THEN {_num('lat')} END AS y
FROM (SELECT seq, lon, lat, CASE WHEN regexp_full_match(lon, {_NUM}) AND regexp_full_match(lat, {_NUM})
                                 THEN 'POINT(' || lon || ' ' || lat || ')' END AS wkt FROM vessel_reports)
"""

DRAUGHT_BAND_FILTER_SQL = f"""
SELECT r.seq, r.mmsi, r.d AS draught, g.max_draught
FROM (SELECT seq, mmsi, {_num(_miss('draught'))} AS d FROM vessel_reports) r
JOIN vessel_registry g ON g.mmsi = r.mmsi
WHERE r.d IS NOT NULL AND g.max_draught > 0 AND r.d BETWEEN 0.5 * g.max_draught AND 1.2 * g.max_draught
"""

_ACCEPTED_LEGS_SQL = f"""
SELECT * FROM (
  SELECT mmsi, seq, updatetime, destination_tidied, t, x, y, lag(seq) OVER w AS prev_seq, lag(x) OVER w AS px,
         lag(y) OVER w AS py, lag(destination_tidied) OVER w AS prev_dest
  FROM (SELECT *, {_T} AS t, {_X} AS x, {_Y} AS y FROM ({CLEAN_VESSEL_TRACKS_SQL}))
  WINDOW w AS (PARTITION BY mmsi ORDER BY seq))
WHERE prev_seq IS NOT NULL
"""

VESSEL_DAILY_DISTANCE_SQL = f"""
SELECT mmsi, CAST(make_timestamp(t * 1000) AS DATE) AS day, sum({_hav('px', 'py', 'x', 'y')}) AS distance_m,
       CAST(count(*) AS BIGINT) AS legs
FROM ({_ACCEPTED_LEGS_SQL}) GROUP BY ALL
"""

VESSEL_TRACK_SUMMARY_SQL = f"""
WITH raw AS (SELECT mmsi, CAST(count(*) AS BIGINT) AS reports,
                    min(try_strptime(updatetime, '%Y-%m-%d %H:%M:%S')) AS first_time,
                    max(try_strptime(updatetime, '%Y-%m-%d %H:%M:%S')) AS last_time
             FROM vessel_reports WHERE mmsi IS NOT NULL GROUP BY mmsi),
acc AS (SELECT mmsi, count(*) AS accepted FROM ({CLEAN_VESSEL_TRACKS_SQL}) GROUP BY mmsi),
dist AS (SELECT mmsi, sum({_hav('px', 'py', 'x', 'y')}) AS distance_m FROM ({_ACCEPTED_LEGS_SQL}) GROUP BY mmsi)
SELECT raw.mmsi, reports, CAST(coalesce(accepted, 0) AS BIGINT) AS accepted, first_time, last_time,
       coalesce(distance_m, 0.0) AS distance_m
FROM raw LEFT JOIN acc ON acc.mmsi = raw.mmsi LEFT JOIN dist ON dist.mmsi = raw.mmsi
"""

VESSEL_DESTINATION_CHANGES_SQL = f"""
SELECT mmsi, seq, updatetime, prev_dest AS from_dest, destination_tidied AS to_dest
FROM ({_ACCEPTED_LEGS_SQL}) WHERE destination_tidied IS DISTINCT FROM prev_dest
"""

UNKNOWN_VESSEL_REPORTS_SQL = """
SELECT mmsi, CAST(count(*) AS BIGINT) AS reports FROM vessel_reports
WHERE mmsi IS NOT NULL AND mmsi NOT IN (SELECT mmsi FROM vessel_registry)
GROUP BY mmsi
"""

_D_STAY = _hav("g.ax", "g.ay", "u.x", "u.y")
_D_PORT = _hav("s.lon", "s.lat", "p.lon", "p.lat")

VESSEL_PORT_CALLS_SQL = f"""
WITH RECURSIVE u AS (
  SELECT mmsi, seq, {_T} AS t, {_X} AS x, {_Y} AS y, row_number() OVER (PARTITION BY mmsi ORDER BY seq) AS k
  FROM ({CLEAN_VESSEL_TRACKS_SQL.replace("vessel_reports", "voyage_reports")})),
g AS (
  SELECT mmsi, k, seq, t, seq AS stay, x AS ax, y AS ay FROM u WHERE k = 1
  UNION ALL
  SELECT u.mmsi, u.k, u.seq, u.t, CASE WHEN {_D_STAY} > 500 THEN u.seq ELSE g.stay END,
         CASE WHEN {_D_STAY} > 500 THEN u.x ELSE g.ax END, CASE WHEN {_D_STAY} > 500 THEN u.y ELSE g.ay END
  FROM g JOIN u ON u.mmsi = g.mmsi AND u.k = g.k + 1),
s AS (
  SELECT mmsi, stay AS seq, arg_min(t, seq) AS t0, arg_max(t, seq) AS t1, CAST(count(*) AS BIGINT) AS reports,
         min(ax) AS lon, min(ay) AS lat
  FROM g GROUP BY mmsi, stay HAVING t1 - t0 > 3600 * 1000),
n AS (
  SELECT s.seq, p.port_id, p.port_name, {_D_PORT} AS port_m,
         row_number() OVER (PARTITION BY s.seq ORDER BY {_D_PORT}, p.port_id) AS place
  FROM s JOIN ports p ON p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90 AND {_D_PORT} <= 10000)
SELECT s.mmsi, s.seq, make_timestamp(t0 * 1000) AS arrived_at, make_timestamp(t1 * 1000) AS left_at, reports, lon, lat,
       port_id, port_name, port_m
FROM s LEFT JOIN n ON n.seq = s.seq AND n.place = 1
"""
