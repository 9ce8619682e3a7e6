"""The speed gate: drop a report that would need more than a maximum speed
from the vessel's last accepted position (its anchor).

The gate is sequential: whether a report passes depends on the anchor, and
the anchor moves only when a report passes. A `lag` over the previous report
gives a different (wrong) answer, so the decisions are made by a small
per-chunk state machine in a pandas UDF.

To keep a busy vessel from landing whole in one task, each vessel's reports
are cut into chunks of the arrival order (`seq // chunk_size`), and every
chunk runs the state machine from a guessed incoming anchor (the last
candidate of the previous chunk). A chunk's guess is then checked against the
true final anchor of the chunk before it; only chunks whose guess was wrong
are run again. Two runs that start from different anchors agree from the
first report both accept, so a wrong guess changes few decisions and the
repair usually takes one more round over a handful of chunks.

An anchor can also stand still over many chunks, for instance after a report
dated years ahead. Once a chunk hands on the anchor it got, the chunks after it
are tried with that anchor together, twice as many in each round, so such a
stretch takes a number of rounds that grows with the logarithm of its length.

The same scan serves other rules by which an anchor moves along a track, such as
the first report of a stay (`moving_anchors`).

The result is exact: the loop ends only when every chunk's incoming anchor is
the one the previous chunk hands on, and each round settles the first wrong
chunk of each vessel for good.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.geo import HAVERSINE_RADIUS_M
from eventide.operators.scans import DEFAULT_CHUNK, chunk_of
from eventide.session import ensure_reliable_checkpoints

# Maximum plausible speed of a vessel, metres per second (about 25 knots).
MAX_SPEED_M_S = 12.85

_ANCHOR = ["seq", "t_ms", "lon", "lat"]
_REPORT = ["mmsi", "chunk", *_ANCHOR]


def _haversine(lon1: float, lat1: float, lon2: float, lat2: float, radius: float) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2.0 * radius * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _scan_chunk(moves: Callable[..., bool]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        a_t = float(pdf["a_t_ms"].iloc[0])
        a_lon = float(pdf["a_lon"].iloc[0])
        a_lat = float(pdf["a_lat"].iloc[0])
        t = pdf["t_ms"].to_numpy(dtype="float64")
        lon = pdf["lon"].to_numpy(dtype="float64")
        lat = pdf["lat"].to_numpy(dtype="float64")
        passed = [False] * len(pdf)
        for i in range(len(pdf)):
            if moves(a_t, a_lon, a_lat, t[i], lon[i], lat[i]):
                passed[i] = True
                a_t, a_lon, a_lat = t[i], lon[i], lat[i]
        return pdf.loc[passed, _REPORT]

    return run


def speed_gate(points: DataFrame, max_speed_m_s: float = MAX_SPEED_M_S,
               radius_m: float = HAVERSINE_RADIUS_M, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reports that pass the gate: mmsi, seq.

    points: mmsi, seq (unique), t_ms (epoch ms), lon, lat (degrees), and
    eligible (BOOLEAN). Only usable rows should be given (time and position
    known). Each vessel's first row anchors the gate and is never output;
    later rows pass only if eligible, and a passing row becomes the anchor.
    """
    limit_per_ms = max_speed_m_s / 1000.0

    def reachable(a_t, a_lon, a_lat, t, lon, lat):
        return _haversine(a_lon, a_lat, lon, lat, radius_m) <= limit_per_ms * (t - a_t)

    return moving_anchors(points, reachable, chunk_size)


def moving_anchors(points: DataFrame, moves: Callable[..., bool], chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The rows to which each vessel's anchor moves: mmsi, seq.

    The anchor is first the vessel's first row and moves to each later eligible
    row for which `moves(anchor time, lon, lat, row's time, lon, lat)` is true;
    the points are those of `speed_gate`. The first row is not returned.
    """
    ensure_reliable_checkpoints(points.sparkSession)
    pts = points.select("mmsi", "seq", "t_ms", "lon", "lat", "eligible")
    anchor_struct = F.struct(*[F.col(c).alias(c) for c in _ANCHOR])
    first = pts.groupBy("mmsi").agg(F.min_by(anchor_struct, F.col("seq")).alias("a0"))
    cand = (pts.join(first, "mmsi")
            .filter(F.col("eligible") & (F.col("seq") > F.col("a0.seq")))
            .select("mmsi", "seq", "t_ms", "lon", "lat", chunk_of("seq", chunk_size).alias("chunk")))
    cand = cand.persist()
    held = [cand]

    # One row per (vessel, chunk): the guessed incoming anchor is the previous
    # chunk's last candidate, and the vessel's first row for its first chunk.
    by_vessel = Window.partitionBy("mmsi").orderBy("chunk")
    chunks = (cand.groupBy("mmsi", "chunk").agg(F.max_by(anchor_struct, F.col("seq")).alias("last"))
              .join(first, "mmsi"))
    incoming = chunks.select("mmsi", "chunk", "a0", F.coalesce(F.lag("last").over(by_vessel), "a0").alias("a"))
    incoming = incoming.persist()
    held.append(incoming)

    run = _scan_chunk(moves)

    def decide(inc: DataFrame) -> DataFrame:
        rows = cand.join(inc.select("mmsi", "chunk", F.col("a.t_ms").alias("a_t_ms"),
                                    F.col("a.lon").alias("a_lon"), F.col("a.lat").alias("a_lat")),
                         ["mmsi", "chunk"])
        return rows.groupBy("mmsi", "chunk").applyInPandas(run, StructType([cand.schema[c] for c in _REPORT]))

    passing = decide(incoming).persist()
    held.append(passing)
    so_far = by_vessel.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = 1
    while True:
        # The anchor each chunk hands on: its last passing row, else the one it got.
        last_pass = passing.groupBy("mmsi", "chunk").agg(F.max_by(anchor_struct, F.col("seq")).alias("p"))
        handed = incoming.join(last_pass, ["mmsi", "chunk"], "left").withColumn("out", F.coalesce("p", "a"))
        checked = (handed.withColumns({"true_a": F.coalesce(F.lag("out").over(by_vessel), "a0"),
                                       "still": F.lag(F.col("p").isNull(), 1, False).over(by_vessel),
                                       "place": F.row_number().over(by_vessel)})
                   .withColumn("wrong", F.col("a.seq") != F.col("true_a.seq"))
                   .withColumn("near", F.last(F.when(F.col("wrong"), F.struct("place", "true_a", "still")), True).over(so_far)))
        # Behind an anchor that stands still, the next chunks are tried with it as well.
        guess = F.when(F.col("wrong"), F.col("true_a")).when(
            F.col("near.still") & (F.col("place") - F.col("near.place") < reach), F.col("near.true_a"))
        redo = (checked.withColumn("guess", guess).filter(F.col("guess.seq") != F.col("a.seq"))
                .select("mmsi", "chunk", "a0", F.col("guess").alias("a")).persist())
        held.append(redo)
        if redo.isEmpty():
            break
        # Repair rounds cut the growing lineage with reliable checkpoints, so a
        # lost executor never forces a replay of earlier rounds.
        again = redo.select("mmsi", "chunk")
        passing = passing.join(again, ["mmsi", "chunk"], "left_anti").unionByName(decide(redo)).checkpoint()
        incoming = incoming.join(again, ["mmsi", "chunk"], "left_anti").unionByName(redo).checkpoint()
        reach = min(2 * reach, 1 << 30)
    # Keep only the (small) passing set, reliably, and release the working data.
    passed = passing.select("mmsi", "seq").checkpoint()
    for df in held:
        df.unpersist()
    return passed
