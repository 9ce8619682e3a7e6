"""Stays of vessels at one position, and the port where each stay was.

A stay begins with a report and holds all following reports of the vessel within
a radius of it; the first report farther away begins the next stay. So a stay's
anchor moves only on leaving, like the speed gate's anchor moves only on passing,
and the same chunked scan finds it: a vessel's track is never one task, and a
stay across chunks is one stay.

The nearest port is looked up through a grid. Its cells are so large that a port
within the allowed distance lies in the stay's own or a neighbouring cell; ports,
the small side, are listed under all of these, also across longitude 180 and
around the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import HAVERSINE_RADIUS_M, haversine_m
from eventide.operators.gate import _haversine, moving_anchors
from eventide.operators.scans import DEFAULT_CHUNK, last_non_null
from eventide.operators.tracks import with_track_values
from eventide.session import ensure_reliable_checkpoints

#: A report farther than this from a stay's first report ends the stay.
STAY_RADIUS_M = 500.0
MIN_STAY_S = 3600
MAX_PORT_M = 10_000.0


def track_points(clean: DataFrame) -> DataFrame:
    """Positions of a cleaned track as numbers: mmsi, seq, t_ms, lon, lat. Stored, as a scan reads them several times."""
    ensure_reliable_checkpoints(clean.sparkSession)
    return with_track_values(clean).select("mmsi", "seq", "t_ms", F.col("x").alias("lon"), F.col("y").alias("lat")).checkpoint()


def stay_of_each_report(points: DataFrame, radius_m: float = STAY_RADIUS_M, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The points with `stay`, the seq of the report with which their stay began."""
    def leaves(a_t, a_lon, a_lat, t, lon, lat):
        return _haversine(a_lon, a_lat, lon, lat, HAVERSINE_RADIUS_M) > radius_m

    begun = moving_anchors(points.withColumn("eligible", F.lit(True)), leaves, chunk_size).select("seq", F.col("seq").alias("begin"))
    marked = points.join(begun, "seq", "left")
    known = last_non_null(marked, ["mmsi"], "seq", ["begin"], suffix="_stay", chunk_size=chunk_size)
    # before any move, a vessel is at the stay of its first report
    first = points.groupBy("mmsi").agg(F.min("seq").alias("first"))
    return known.join(first, "mmsi").select(*points.columns, F.coalesce("begin_stay", "first").alias("stay"))


def long_stays(points: DataFrame, radius_m: float = STAY_RADIUS_M, min_stay_s: int = MIN_STAY_S,
               chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Stays whose last report is more than min_stay_s later than the first.

    Output: mmsi, seq (of the first report), arrived_at, left_at, reports, and
    lon, lat of the first report.
    """
    first = F.min_by(F.struct("t_ms", "lon", "lat"), "seq")
    stays = (stay_of_each_report(points, radius_m, chunk_size).groupBy("mmsi", "stay")
             .agg(first.alias("a"), F.max_by("t_ms", "seq").alias("left_ms"), F.count(F.lit(1)).alias("reports")))
    return (stays.filter(F.col("left_ms") - F.col("a.t_ms") > min_stay_s * 1000)
            .select("mmsi", F.col("stay").alias("seq"), F.timestamp_millis("a.t_ms").alias("arrived_at"),
                    F.timestamp_millis("left_ms").alias("left_at"), "reports", "a.lon", "a.lat"))


class Grid:
    """Cells (band, cell) of the sphere; points within `reach_m` lie in neighbouring ones."""

    def __init__(self, reach_m: float):
        self.reach = reach_m / HAVERSINE_RADIUS_M * (1 + 1e-9)  # as an angle
        self.height = min(180.0, math.degrees(self.reach))

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.height).cast("int")

    def cells(self, band: Column) -> Column:
        """How many cells lie side by side in a band: fewer towards the poles, where degrees are short."""
        edge = F.greatest(F.abs((band - 1) * F.lit(self.height) - 90.0), F.abs((band + 2) * F.lit(self.height) - 90.0))
        ratio = F.lit(math.sin(min(self.reach, math.pi) / 2)) / F.cos(F.radians(F.least(edge, F.lit(90.0))))
        width = F.when((edge >= 90.0) | (ratio >= 1.0), F.lit(360.0)).otherwise(F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0)))))
        return F.greatest(F.floor(360.0 / (width * (1 + 1e-9))), F.lit(1)).cast("int")

    def cell(self, band: Column, lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / 360.0 * self.cells(band)).cast("int"), self.cells(band))

    def neighbourhood(self, lon: Column, lat: Column) -> Column:
        """All cells, as structs, in which points within reach can lie."""
        def beside(band):
            return F.transform(F.array(*[F.lit(k) for k in (-1, 0, 1)]), lambda k: F.struct(
                band.alias("band"), F.pmod(self.cell(band, lon) + k, self.cells(band)).alias("cell")))

        return F.array_distinct(F.flatten(F.array(*[beside(self.band(lat) + k) for k in (-1, 0, 1)])))


def with_nearest_port(stays: DataFrame, ports: DataFrame, max_port_m: float = MAX_PORT_M) -> DataFrame:
    """The stays with port_id, port_name, port_m of the nearest port within max_port_m, null where there is none.

    Ties go to the smallest port_id. Ports without a valid position are ignored.
    """
    grid = Grid(max_port_m)
    valid = F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)
    listed = (ports.filter(valid).select("port_id", "port_name", F.col("lon").alias("port_lon"), F.col("lat").alias("port_lat"),
                                         F.explode(grid.neighbourhood(F.col("lon"), F.col("lat"))).alias("at"))
              .select("port_id", "port_name", "port_lon", "port_lat", "at.band", "at.cell"))
    band = grid.band(F.col("lat"))
    placed = stays.select("*", band.alias("band"), grid.cell(band, F.col("lon")).alias("cell"))
    away = haversine_m(F.col("lon"), F.col("lat"), F.col("port_lon"), F.col("port_lat"))
    near = placed.join(listed, ["band", "cell"], "left").withColumn("port_m", away)
    nearest = F.min(F.when(F.col("port_m") <= max_port_m, F.struct("port_m", "port_id", "port_name")))
    return (near.groupBy(*stays.columns).agg(nearest.alias("p"))
            .select(*stays.columns, "p.port_id", "p.port_name", "p.port_m"))
