"""Positions on the globe as points of the unit sphere.

Straight distances between such points order as great-circle distances do, and
neither the poles nor the antimeridian need care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def unit_point(lon: Column, lat: Column) -> dict[str, Column]:
    """Columns ``x``, ``y`` and ``z`` of a position given in degrees."""
    lon, lat = F.radians(lon), F.radians(lat)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def chord(km: float) -> float:
    """Straight distance on the unit sphere of two points ``km`` apart."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def great_circle_km(straight: Column) -> Column:
    """Great-circle distance of two points with this straight distance."""
    return F.asin(F.least(straight / 2, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
