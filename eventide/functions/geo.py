"""Distances between positions given in degrees, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of the great-circle (haversine) distance, metres (WGS-84 equator).
HAVERSINE_RADIUS_M = 6_378_137.0
# Sphere radius of the flat-earth distance, metres (mean Earth radius).
PLANAR_RADIUS_M = 6_371_000.0


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius_m: float = HAVERSINE_RADIUS_M) -> Column:
    """Great-circle metres between two positions; null if any input is null.

    The haversine term is clamped to [0, 1] so rounding cannot push asin out
    of its domain; the clamp uses `when`, so a null input stays null.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    h = F.when(h > 1.0, F.lit(1.0)).when(h < 0.0, F.lit(0.0)).otherwise(h)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))


def planar_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
             radius_m: float = PLANAR_RADIUS_M) -> Column:
    """Euclidean distance in degrees scaled to metres, no latitude correction."""
    return F.hypot(lon2 - lon1, lat2 - lat1) * F.lit(math.pi / 180.0 * radius_m)


def knots_to_m_per_ms(knots: Column) -> Column:
    """Metres per millisecond of a speed in knots (1 knot = 1852 m per hour)."""
    return knots * F.lit(1852.0 / 3_600_000.0)
