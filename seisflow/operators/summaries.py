"""Daily country summary and magnitude-class summary, and their maintenance.

The daily summary has one row per (country, continent, UTC day) with the event
count and mean magnitude, depth and significance. The magnitude summary counts
events of magnitude 3 or more per (country, continent, size class). Both count
every stored row, repeats included, and leave out rows with no country; null
continent is a group of its own.

The daily summary is maintained in one of two ways:

* ``touched_days`` (default): every UTC day an incoming batch touches is
  recomputed from the fact table and replaces that day's rows. The result
  equals a full rebuild, late events included.
* ``high_water_mark``: only fact rows strictly after the latest summarised day
  are aggregated and upserted on (day_ts, country). This reproduces the
  classic incremental model with its gaps: the latest day is recomputed
  without its events at exactly 00:00, and late events before it are missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions.magnitude import (
    MAGNITUDE_CLASSES,
    TOP_CLASS,
    is_classified,
    magnitude_category,
)
from seisflow.functions.timefmt import utc_day
from seisflow.schemas import DAILY_SUMMARY_COLUMNS, MAGNITUDE_SUMMARY_COLUMNS

DAILY_KEY = ["day_ts", "country"]


class DuplicateKeyError(RuntimeError):
    """A summary delta holds two rows for one upsert key."""


def daily_summary(facts: DataFrame) -> DataFrame:
    """Count and means per (country, continent, UTC day) over rows with a country."""
    return (
        facts.where(F.col("country").isNotNull())
        .groupBy("country", "continent", utc_day(F.col("time")).alias("day_ts"))
        .agg(
            F.count(F.lit(1)).alias("earthquakes_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.avg("depth").alias("avg_depth"),
            F.avg("significance").alias("avg_significance"),
        )
        .select(*DAILY_SUMMARY_COLUMNS)
    )


# Per-class event counts stored beside each daily summary row, in class order.
CLASS_NAMES = [name for _, name in MAGNITUDE_CLASSES] + [TOP_CLASS]
CLASS_COUNT_COLUMNS = [f"n_{name.lower()}" for name in CLASS_NAMES]


def daily_rollup(facts: DataFrame) -> DataFrame:
    """The daily summary plus, per row, the number of events in each
    magnitude class. One scan yields both summaries: the magnitude summary is
    the sum of these counts over days (:func:`magnitude_from_rollup`)."""
    classified = is_classified(F.col("magnitude"))
    category = magnitude_category(F.col("magnitude"))
    counts = [
        F.count_if(classified & (category == F.lit(name))).alias(col)
        for name, col in zip(CLASS_NAMES, CLASS_COUNT_COLUMNS)
    ]
    return (
        facts.where(F.col("country").isNotNull())
        .groupBy("country", "continent", utc_day(F.col("time")).alias("day_ts"))
        .agg(
            F.count(F.lit(1)).alias("earthquakes_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.avg("depth").alias("avg_depth"),
            F.avg("significance").alias("avg_significance"),
            *counts,
        )
        .select(*DAILY_SUMMARY_COLUMNS, *CLASS_COUNT_COLUMNS)
    )


def magnitude_from_rollup(rollup: DataFrame) -> DataFrame:
    """The magnitude summary from per-day class counts (a small table)."""
    long = rollup.unpivot(
        ["country", "continent"],
        CLASS_COUNT_COLUMNS,
        "class_column",
        "n",
    )
    name_of = F.create_map(*[x for c, n in zip(CLASS_COUNT_COLUMNS, CLASS_NAMES) for x in (F.lit(c), F.lit(n))])
    return (
        long.groupBy("country", "continent", name_of[F.col("class_column")].alias("magnitude_category"))
        .agg(F.sum("n").cast("long").alias("earthquake_count"))
        .where(F.col("earthquake_count") > 0)
        .select(*MAGNITUDE_SUMMARY_COLUMNS)
    )


def magnitude_summary(facts: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Events of magnitude 3 or more per (country, continent, size class),
    optionally split further by ``extra_keys``."""
    extra = list(extra_keys or [])
    return (
        facts.where(F.col("country").isNotNull() & is_classified(F.col("magnitude")))
        .groupBy(
            "country",
            "continent",
            magnitude_category(F.col("magnitude")).alias("magnitude_category"),
            *extra,
        )
        .agg(F.count(F.lit(1)).alias("earthquake_count"))
        .select(*MAGNITUDE_SUMMARY_COLUMNS, *extra)
    )


def check_unique_daily_keys(delta: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError` when ``delta`` has two rows for one
    (day_ts, country), as happens when one country is stored under two
    continents on a day. Nothing may be written in that case."""
    clash = (
        delta.groupBy(*DAILY_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*DAILY_KEY)
        .limit(1)
        .collect()
    )
    if clash:
        row = clash[0]
        raise DuplicateKeyError(
            f"daily summary delta has several rows for day {row['day_ts']} and country {row['country']!r}"
        )


def upsert_daily(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Replace target rows whose (day_ts, country) occurs in ``delta``, insert
    the rest of ``delta`` and keep the other target rows. Fails on duplicate
    keys in the delta."""
    check_unique_daily_keys(delta)
    kept = target.join(delta.select(*DAILY_KEY), DAILY_KEY, "left_anti")
    return kept.unionByName(delta.select(*DAILY_SUMMARY_COLUMNS))


def high_water_mark(summary: DataFrame) -> dt.datetime | None:
    """The latest ``day_ts`` in a summary, or None when it is empty."""
    return summary.agg(F.max("day_ts").alias("h")).first()["h"]


def after_high_water(facts: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Fact rows with a country strictly after ``mark`` (all of them if None)."""
    rows = facts.where(F.col("country").isNotNull())
    if mark is None:
        return rows
    return rows.where(F.col("time") > F.lit(mark))


def high_water_refresh(target: DataFrame, facts: DataFrame) -> DataFrame:
    """The high-water-mark refresh: aggregate rows after the mark, upsert them.
    An empty target means a full build."""
    mark = high_water_mark(target)
    if mark is None:
        return daily_summary(facts)
    delta = daily_summary(after_high_water(facts, mark))
    return upsert_daily(target, delta)


def reconcile_days(facts: DataFrame, summary: DataFrame) -> DataFrame:
    """Days whose summary count differs from the fact table's rows with a
    country; either side may be 0. Sound because the fact table is insert-only."""
    fact_counts = (
        facts.where(F.col("country").isNotNull())
        .groupBy(utc_day(F.col("time")).alias("day_ts"))
        .agg(F.count(F.lit(1)).alias("fact_count"))
    )
    summary_counts = summary.groupBy("day_ts").agg(F.sum("earthquakes_count").alias("summary_count"))
    return (
        fact_counts.join(summary_counts, "day_ts", "full_outer")
        .select(
            "day_ts",
            F.coalesce("fact_count", F.lit(0)).cast("long").alias("fact_count"),
            F.coalesce("summary_count", F.lit(0)).cast("long").alias("summary_count"),
        )
        .where(F.col("fact_count") != F.col("summary_count"))
    )


def summary_drift(hwm: DataFrame, full: DataFrame) -> DataFrame:
    """Rows where two daily summaries disagree: a key on one side only, or a
    count or mean magnitude that differs (relative 1e-9). Null continent
    matches null."""
    a = hwm.select(
        "country", "continent", "day_ts",
        F.col("earthquakes_count").alias("hwm_count"),
        F.col("avg_magnitude").alias("hwm_avg_magnitude"),
    ).alias("a")
    b = full.select(
        "country", "continent", "day_ts",
        F.col("earthquakes_count").alias("full_count"),
        F.col("avg_magnitude").alias("full_avg_magnitude"),
    ).alias("b")
    cond = (
        (F.col("a.country") == F.col("b.country"))
        & F.col("a.continent").eqNullSafe(F.col("b.continent"))
        & (F.col("a.day_ts") == F.col("b.day_ts"))
    )
    joined = a.join(b, cond, "full_outer")
    ha, fa = F.col("hwm_avg_magnitude"), F.col("full_avg_magnitude")
    mean_differs = F.abs(ha - fa) > F.lit(1e-9) * F.greatest(F.abs(ha), F.abs(fa), F.lit(1e-300))
    differs = (
        F.col("a.country").isNull()
        | F.col("b.country").isNull()
        | (F.col("hwm_count") != F.col("full_count"))
        | ~ha.eqNullSafe(fa) & (ha.isNull() | fa.isNull() | mean_differs)
    )
    return joined.where(differs).select(
        F.coalesce("a.country", "b.country").alias("country"),
        F.when(F.col("a.country").isNotNull(), F.col("a.continent")).otherwise(F.col("b.continent")).alias("continent"),
        F.coalesce("a.day_ts", "b.day_ts").alias("day_ts"),
        "hwm_count",
        "full_count",
        "hwm_avg_magnitude",
        "full_avg_magnitude",
    )
