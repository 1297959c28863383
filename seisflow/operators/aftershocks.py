"""Main shocks and aftershocks: a join of events within reach of a larger one.

An event of magnitude M can trigger others within a distance and a time that
both grow with M (the window of Gardner and Knopoff). Each event's parent is
the largest event whose reach it lies in.

The join is an equi-join on grid cells. Positions are points of the unit
sphere in three dimensions, so poles and the antimeridian need no care. Every
two whole magnitudes share a grid, with cells twice as wide as their largest
reach: a possible parent is listed in each cell its reach touches, mostly one to
three, and an event looks into one cell for every grid from its own upwards.
Smaller cells would compare fewer events, but list every one many times over.
Matches are reduced to the best parent before they are shuffled, and adaptive
execution splits cells that hold very many events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
SECONDS_A_DAY = 86400.0
# No two timestamps are further apart than this.
LONGEST_DAYS = 3_700_000.0
# Grids exist from and to these magnitudes, one for every so many whole ones;
# smaller and larger events use the nearest.
LEVELS = (0, 12)
LEVEL_STEP = 2

EVENT = ["earthquake_id", "time", "lon", "lat", "magnitude"]


def reach_km(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), magnitude * 0.1238 + 0.983)


def reach_days(magnitude: Column) -> Column:
    days = F.when(magnitude >= 6.5, F.pow(F.lit(10.0), magnitude * 0.032 + 2.7389)).otherwise(
        F.pow(F.lit(10.0), magnitude * 0.5409 - 0.547)
    )
    return F.least(days, F.lit(LONGEST_DAYS))


def _chord(km: Column) -> Column:
    """Straight distance on the unit sphere of two points ``km`` apart."""
    angle = km / EARTH_RADIUS_KM
    return F.when(angle >= math.pi, 2.1).otherwise(F.sin(angle / 2) * 2)


def _cell_side(level: Column) -> Column:
    return _chord(reach_km(level + LEVEL_STEP)) * 4


def _cell_seconds(level: Column) -> Column:
    return reach_days(level + LEVEL_STEP) * SECONDS_A_DAY


def _seconds(time: str) -> Column:
    return F.unix_micros(time) / 1e6


def _located(events: DataFrame) -> DataFrame:
    lon, lat = F.radians("lon"), F.radians("lat")
    low, high = LEVELS
    return events.where("lon is not null and lat is not null").select(
        *EVENT,
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
        _seconds("time").alias("t"),
        F.greatest(F.lit(low), F.least(F.lit(high), F.floor(F.col("magnitude") / LEVEL_STEP) * LEVEL_STEP)).cast("int").alias("level"),
    )


def _touched(low: Column, high: Column, side: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / side), F.floor(high / side)))


def _parents(located: DataFrame) -> DataFrame:
    """Every event in each cell that its reach touches."""
    level = F.col("level")
    rows = located.select(
        F.col("earthquake_id").alias("a_id"),
        F.col("time").alias("a_time"),
        F.col("magnitude").alias("a_magnitude"),
        *[F.col(c).alias(f"a_{c}") for c in "xyzt"],
        "level",
        _chord(reach_km(F.col("magnitude"))).alias("a_reach"),
        (reach_days(F.col("magnitude")) * SECONDS_A_DAY).alias("a_seconds"),
    )
    for axis in "xyz":
        at = F.col(f"a_{axis}")
        # Places within reach lie on the sphere too, so they differ little along
        # an axis that points to them. Slightly wider, so that rounding loses no cell.
        along = F.sqrt(F.greatest(F.lit(0.0), 1 - at * at)) + F.col("a_reach") / 2
        wide = F.col("a_reach") * along * 1.000001 + 1e-9
        rows = rows.withColumn(f"c{axis}", _touched(at - wide, at + wide, _cell_side(level)))
    return rows.withColumn("ct", _touched(F.col("a_t"), F.col("a_t") + F.col("a_seconds"), _cell_seconds(level)))


def _children(located: DataFrame, levels: list[int]) -> DataFrame:
    """Every event once for each grid that a parent of it can be in."""
    present = F.array(*[F.lit(n) for n in levels])
    rows = located.withColumn("level", F.explode(F.filter(present, lambda n: n >= F.col("level"))))
    side = _cell_side(F.col("level"))
    return rows.select(
        "*",
        *[F.floor(F.col(c) / side).alias(f"c{c}") for c in "xyz"],
        F.floor(F.col("t") / _cell_seconds(F.col("level"))).alias("ct"),
    )


def aftershock_parents(facts: DataFrame) -> DataFrame:
    """One row per distinct event with its parent, null for a main shock.

    Events without magnitude are left out; an event without position is a main
    shock and nobody's parent. Among several parents the largest counts, then
    the earliest, then the one with the smallest id."""
    events = facts.select(
        "earthquake_id", "time", F.col("position.lon").alias("lon"), F.col("position.lat").alias("lat"), "magnitude"
    ).where("magnitude is not null and not isnan(magnitude)").distinct()
    located = _located(events)
    # At most one value for each magnitude of LEVELS.
    levels = sorted(r["level"] for r in located.select("level").distinct().collect())
    best = "struct<rank:double,time:timestamp,id:string>"
    rows = events.withColumn("parent", F.lit(None).cast(best))
    if levels:
        apart = sum(F.pow(F.col(c) - F.col(f"a_{c}"), 2) for c in "xyz")
        within = (
            (F.col("a_magnitude") > F.col("magnitude"))
            & (F.col("time") > F.col("a_time"))
            & (_seconds("time") <= _seconds("a_time") + F.col("a_seconds"))
            & (apart <= F.pow("a_reach", F.lit(2)))
            & (F.col("a_id") != F.col("earthquake_id"))
        )
        found = _children(located, levels).join(_parents(located), ["level", "cx", "cy", "cz", "ct"]).where(within)
        rows = rows.unionByName(
            found.select(
                *EVENT,
                F.struct(
                    (-F.col("a_magnitude")).alias("rank"), F.col("a_time").alias("time"), F.col("a_id").alias("id")
                ).alias("parent"),
            ).groupBy(*EVENT).agg(F.min("parent").alias("parent"))
        )
    return rows.groupBy(*EVENT).agg(F.min("parent").alias("parent")).select(
        *EVENT,
        F.col("parent.id").alias("parent_id"),
        F.col("parent.time").alias("parent_time"),
        F.col("parent").isNotNull().alias("is_aftershock"),
    )
