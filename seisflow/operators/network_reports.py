"""One row for each physical earthquake, though several networks report it.

Reports of different networks match if they are close in time and space. The
closest matches count first: each unites the groups of its two reports unless
both have one of the same network, as a network reports an earthquake once.

Whether a match counts depends only on closer matches of the same two groups.
So all matches that are the closest one for both their groups are settled at
the same time. After a few passes none is left, and the result is that of going
through the matches one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators.sphere import chord, great_circle_km, unit_point

SECONDS_APART = 16
KM_APART = 100.0
#: How far a match can be, in microseconds and along each axis of the unit sphere.
REACH = {"t": SECONDS_APART * 1_000_000, **dict.fromkeys("xyz", chord(KM_APART) * 1.000001)}
#: Width of a cell. Cells of two reaches would list every report 16 times.
CELL_REACHES = 10


def _placed(reports: DataFrame) -> DataFrame:
    """``earthquake_id``, time ``t`` and place ``x, y, z`` of the reports that have both."""
    lon, lat = F.col("position.lon"), F.col("position.lat")
    return reports.where(~F.isnan(lon) & ~F.isnan(lat) & F.col("time").isNotNull()).select(
        "earthquake_id", F.unix_micros("time").alias("t"), *(c.alias(n) for n, c in unit_point(lon, lat).items())
    )


def _in_reach(placed: DataFrame) -> DataFrame:
    """Every report in each cell that its reach touches, mostly one to three."""
    for name, far in REACH.items():
        at, side = F.col(name), CELL_REACHES * far
        placed = placed.withColumn(
            f"cell_{name}", F.explode(F.sequence(F.floor((at - far) / side), F.floor((at + far) / side)))
        )
    return placed


def matching_reports(reports: DataFrame) -> DataFrame:
    """Pairs of reports of different networks that can be one earthquake:
    ``a, b`` (ids, ``a`` the smaller) and ``closeness``, which orders them.

    An equi-join on cells of space and time: a report looks for others in the
    few cells that its reach touches, and lies in one cell itself."""
    placed = _placed(reports)
    cells = [f"cell_{n}" for n in REACH]
    other = placed.select(
        *(F.floor(F.col(n) / (CELL_REACHES * far)).alias(f"cell_{n}") for n, far in REACH.items()),
        *(F.col(c).alias(f"other_{c}") for c in placed.columns),
    )
    straight = F.sqrt(sum(F.pow(F.col(c) - F.col(f"other_{c}"), 2) for c in "xyz"))
    apart = F.abs(F.col("t") - F.col("other_t"))
    return (
        _in_reach(placed)
        .join(other, cells)
        .where(apart <= REACH["t"])
        .where(F.col("earthquake_id") < F.col("other_earthquake_id"))
        .where(F.substring("earthquake_id", 1, 2) != F.substring("other_earthquake_id", 1, 2))
        .withColumns({"apart": apart, "km": great_circle_km(straight)})
        .where(F.col("km") <= KM_APART)
        .select(
            F.col("earthquake_id").alias("a"),
            F.col("other_earthquake_id").alias("b"),
            F.struct("apart", "km", "earthquake_id", "other_earthquake_id").alias("closeness"),
        )
    )


def grouped_reports(matches: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``earthquake_id, group`` of every report that has a match.

    ``store`` writes a DataFrame and reads it back; every pass is stored."""
    matches = store(matches)
    ids = matches.select(F.explode(F.array("a", "b")).alias("earthquake_id")).distinct()
    groups = store(ids.select("earthquake_id", F.col("earthquake_id").alias("group")))
    while True:
        networks = groups.groupBy("group").agg(F.collect_set(F.substring("earthquake_id", 1, 2)).alias("networks"))
        known = groups.join(networks, "group")
        ends = [known.toDF(f"group_{end}", end, f"networks_{end}") for end in "ab"]
        # Groups only grow, so a match that cannot count now never will.
        matches = store(
            matches.select("a", "b", "closeness")
            .join(ends[0], "a")
            .join(ends[1], "b")
            .where((F.col("group_a") != F.col("group_b")) & ~F.arrays_overlap("networks_a", "networks_b"))
            .select("a", "b", "closeness", "group_a", "group_b")
        )
        if matches.isEmpty():
            return groups
        closest = (
            matches.select(F.explode(F.array("group_a", "group_b")).alias("group"), "closeness")
            .groupBy("group")
            .agg(F.min("closeness").alias("closeness"))
        )
        settled = (
            matches.join(closest.toDF("group_a", "closest_a"), "group_a")
            .join(closest.toDF("group_b", "closest_b"), "group_b")
            .where((F.col("closeness") == F.col("closest_a")) & (F.col("closeness") == F.col("closest_b")))
            .select(F.greatest("group_a", "group_b").alias("group"), F.least("group_a", "group_b").alias("into"))
        )
        groups = store(
            groups.join(settled, "group", "left").select("earthquake_id", F.coalesce("into", "group").alias("group"))
        )


def merged_catalogue(reports: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The report with the largest significance of each earthquake (ties: the
    smallest id), with the number and the sorted ids of all its reports."""
    groups = grouped_reports(matching_reports(reports), store)
    group = F.coalesce("group", "earthquake_id")
    rank = F.struct((-F.col("significance")).alias("rank"), "earthquake_id")
    found = reports.join(groups, "earthquake_id", "left").groupBy(group.alias("group")).agg(
        F.min_by(F.struct(*reports.columns), rank).alias("best"),
        F.count("*").alias("reports"),
        F.sort_array(F.collect_list("earthquake_id")).alias("report_ids"),
    )
    return found.select("best.*", "reports", "report_ids")
