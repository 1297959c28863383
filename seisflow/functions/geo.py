"""Point geometry as plain columns: Web Mercator projection and WKT text."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator (EPSG:3857) sphere radius in metres.
EARTH_RADIUS_M = 6378137.0
# Latitudes are clamped to this before projecting; the poles map to infinity.
LAT_LIMIT_DEG = 89.999


def mercator_x(lon: Column) -> Column:
    """Projected x in metres. Longitude is not wrapped: 180 and -180 are apart."""
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    """Projected y in metres, with latitude clamped to +-89.999 degrees."""
    clamped = F.least(F.greatest(lat, F.lit(-LAT_LIMIT_DEG)), F.lit(LAT_LIMIT_DEG))
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(clamped) / 2))


def position(lon: Column, lat: Column) -> Column:
    """The stored point value, longitude first."""
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def point_wkt(lon: Column, lat: Column) -> Column:
    """``POINT(lon lat)``; each number is the shortest text that reads back as
    the same double, with at least one fractional digit. A null coordinate
    gives null text."""
    return F.concat(
        F.lit("POINT("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")
    )
