"""Stays along a track and the nearest port, on made-up positions."""

import math

import numpy as np
import pytest

from eventide.operators.port_calls import long_stays, stay_of_each_report, with_nearest_port

POINTS = "mmsi string, seq bigint, t_ms bigint, lon double, lat double"
STAYS = "seq bigint, lon double, lat double"
PORTS = "port_id bigint, port_name string, lon double, lat double"


def distance(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_378_137 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("chunk", [1, 4, 1 << 20])
def test_a_stay_across_chunks_is_one_row(spark, chunk):
    # Minutes and degrees of longitude on the equator, where 0.004 degrees are about 445 m.
    track = [(0, 0.0), (30, 0.004), (61, -0.004), (70, 0.0045), (80, 0.008), (90, 0.0005), (100, 0.5), (160, 0.5), (161, 0.6)]
    rows = [("a", 10 + i, m * 60_000, x, 0.0) for i, (m, x) in enumerate(track)] + [("b", 12, 0, 0.0, 0.0), ("b", 30, 3_600_001, 0.0, 0.0)]
    got = sorted(long_stays(spark.createDataFrame(rows, POINTS), chunk_size=chunk).collect())
    assert [(r.mmsi, r.seq, r.reports, r.lon) for r in got] == [("a", 10, 3, 0.0), ("b", 12, 2, 0.0)]
    assert [(r.left_at - r.arrived_at).total_seconds() for r in got] == [3660, 3600.001]


@pytest.mark.parametrize("chunk", [150, 1 << 20])
def test_stays_equal_a_walk_along_the_track(spark, chunk):
    rng = np.random.default_rng(6)
    rows, want = [], {}
    for vessel in range(6):
        lon, anchor = 179.99, None
        for k in range(120):
            lon += float(rng.choice([0, 0.001, -0.001, 0.02], p=[0.5, 0.2, 0.2, 0.1]))
            seq, place = k * 6 + vessel, ((lon + 180) % 360 - 180, 10.0 * vessel)
            if anchor is None or distance(anchor[1], place) > 500:
                anchor = seq, place
            rows.append((f"v{vessel}", seq, k * 60_000, *place))
            want[seq] = anchor[0]
    got = stay_of_each_report(spark.createDataFrame(rows, POINTS), chunk_size=chunk).collect()
    assert {r.seq: r.stay for r in got} == want and len(set(want.values())) > 30


def nearest(spark, places, ports, limit):
    stays = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(places)], STAYS)
    got = with_nearest_port(stays, spark.createDataFrame(ports, PORTS), limit).collect()
    return {r.seq: (r.port_id, r.port_name, r.port_m) for r in got}


def test_ports_across_the_date_line_and_at_the_poles(spark):
    ports = [(1, "east", 179.99, 0.0), (2, None, -180.0, 50.0), (3, "pole", 10.0, 89.99), (4, "no place", None, 0.0), (5, "off", 181.0, 0.0), (6, "twin", 179.99, 0.0)]
    got = nearest(spark, [(-179.99, 0), (180, 50), (-170, 89.99), (100, 0), (180, 0)], ports, 10_000)
    assert {k: v[:2] for k, v in got.items()} == {0: (1, "east"), 1: (2, None), 2: (3, "pole"), 3: (None, None), 4: (1, "east")}
    assert got[0][2] == pytest.approx(distance((-179.99, 0), (179.99, 0))) and got[3][2] is None


@pytest.mark.parametrize("limit", [5_000.0, 2_000_000.0, 12_000_000.0, 30_000_000.0])
def test_nearest_port_equals_brute_force(spark, limit):
    rng = np.random.default_rng(8)
    spread = limit / 111_000
    around = [(179.9, 0), (0, 89), (-60, -75), (12, 54)]
    make = lambda n: [(float((x + rng.normal(0, spread) + 180) % 360 - 180), float(np.clip(y + rng.normal(0, spread / 2), -90, 90))) for x, y in around for _ in range(n)]
    places, sites = make(60), make(20)
    got = nearest(spark, places, [(i, "p", *p) for i, p in enumerate(sites)], limit)
    for i, p in enumerate(places):
        best = min(distance(p, s) for s in sites)  # several ports at a pole are equally near
        assert got[i][2] == (pytest.approx(best, rel=1e-6, abs=1e-3) if best <= limit else None)
