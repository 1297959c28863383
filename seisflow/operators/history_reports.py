"""Reports over the stored fact table.

All are aggregations with partial (map-side) aggregation, so a hot country,
continent or day is pre-combined before any shuffle. Top-k reports use a
filtered ``row_number``, which Spark turns into a map-side group limit, or a
global ``orderBy().limit()``, which keeps only k rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.functions.magnitude import is_classified, magnitude_category
from seisflow.functions.timefmt import utc_date, utc_day
from seisflow.operators.geocode import UNKNOWN_COUNTRY
from seisflow.schemas import FACT_COLUMNS


def _not_nan(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def alert_level_counts(facts: DataFrame) -> DataFrame:
    """Rows per (continent, alert); nulls are groups of their own."""
    return facts.groupBy("continent", "alert").agg(F.count(F.lit(1)).alias("events"))


def approx_distinct_events_by_country(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct event ids per country.

    The sketch is merged across tasks, so the cost does not depend on how many
    rows one country has. ``rsd`` is the relative standard deviation.
    """
    return (
        facts.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("earthquake_id", rsd).cast("double").alias("approx_events"))
    )


def approx_magnitude_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile magnitude per continent
    (rank error at most ``events / accuracy``), with the exact row count."""
    q = F.percentile_approx("magnitude", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.where(F.col("country").isNotNull() & _not_nan("magnitude"))
        .groupBy("continent")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select(
            "continent",
            "events",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def country_continent_conflicts(facts: DataFrame) -> DataFrame:
    """(UTC day, country) pairs stored under more than one continent, null
    counting as a value; such pairs break the daily summary's upsert key."""
    return (
        facts.where(F.col("country").isNotNull())
        .groupBy(utc_day(F.col("time")).alias("day_ts"), "country")
        .agg(
            (
                F.count_distinct("continent")
                + F.max(F.when(F.col("continent").isNull(), 1).otherwise(0))
            ).cast("long").alias("continents")
        )
        .where(F.col("continents") > 1)
    )


def duplicate_stored_keys(facts: DataFrame) -> DataFrame:
    """Merge keys stored more than once, with how many distinct whole rows
    they hold. Exact repeats are combined map-side before the key shuffle."""
    whole = facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        whole.groupBy("earthquake_id", "time")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def event_density_grid(facts: DataFrame) -> DataFrame:
    """Events and strongest magnitude (NaN ignored) per one-degree cell."""
    mag = F.when(~F.isnan("magnitude"), F.col("magnitude"))
    return facts.groupBy(
        F.floor("position.lon").cast("int").alias("cell_lon"),
        F.floor("position.lat").cast("int").alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("events"), F.max(mag).alias("max_magnitude"))


def event_map_points(facts: DataFrame) -> DataFrame:
    """Map points, one per distinct stored row."""
    return facts.select(*FACT_COLUMNS).dropDuplicates().select(
        "earthquake_id",
        F.col("position.lon").alias("lon"),
        F.col("position.lat").alias("lat"),
        "magnitude",
        "time",
        "country",
    )


def fact_quality_report(facts: DataFrame) -> DataFrame:
    """Per UTC day: rows, repeated rows, missing geography and suspicious values."""
    whole = facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return whole.groupBy(utc_date(F.col("time")).alias("day")).agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        rows_where(F.col("country").isNull()).alias("null_country"),
        rows_where(F.col("country") == UNKNOWN_COUNTRY).alias("unknown_country"),
        rows_where(F.col("continent").isNull()).alias("null_continent"),
        rows_where(F.col("depth") < 0).alias("negative_depth"),
        rows_where(F.isnan("magnitude")).alias("nan_magnitude"),
    )


def magnitude_categories(facts: DataFrame) -> DataFrame:
    """Each distinct classified magnitude with its size class."""
    return (
        facts.where(is_classified(F.col("magnitude")))
        .select("magnitude")
        .distinct()
        .withColumn("magnitude_category", magnitude_category(F.col("magnitude")))
    )


def magnitude_histogram(facts: DataFrame, width: float = 0.5) -> DataFrame:
    """Events per magnitude bin of ``width``; ``bin_start`` is the bin's floor."""
    return (
        facts.where(_not_nan("magnitude"))
        .groupBy((F.floor(F.col("magnitude") / width) * F.lit(width)).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def most_severe_countries(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` countries by strongest magnitude, then events, then name."""
    per_country = (
        facts.where(F.col("country").isNotNull() & _not_nan("magnitude"))
        .groupBy("country")
        .agg(F.max("magnitude").alias("max_magnitude"), F.count(F.lit(1)).alias("events"))
    )
    order = [F.col("max_magnitude").desc(), F.col("events").desc(), F.col("country").asc()]
    best = per_country.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country",
        "max_magnitude",
        "events",
    )


def top_significant_events(facts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most significant distinct stored events per continent."""
    w = Window.partitionBy("continent").orderBy(
        F.col("significance").desc(),
        F.col("magnitude").desc(),
        F.col("earthquake_id").asc(),
        F.col("time").asc(),
    )
    ranked = facts.select(*FACT_COLUMNS).dropDuplicates().withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "continent",
        F.col("rank").cast("int").alias("rank"),
        "earthquake_id",
        "time",
        "significance",
        "magnitude",
        "country",
    )


def unknown_share_by_day(facts: DataFrame) -> DataFrame:
    """Per UTC day, the share of events with a country that matched none."""
    return (
        facts.where(F.col("country").isNotNull())
        .groupBy(utc_date(F.col("time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("country") == UNKNOWN_COUNTRY).alias("unknown_events"),
        )
        .withColumn("share", F.col("unknown_events") / F.col("events"))
    )


def scan_days(facts: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= time < end``. On a day-partitioned table carrying
    ``event_date`` the matching date range is added so that only the days in
    range are listed and read."""
    rows = facts.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    if "event_date" in facts.columns:
        last_day = (end - dt.timedelta(microseconds=1)).date()
        rows = rows.where(
            (F.col("event_date") >= F.lit(start.date())) & (F.col("event_date") <= F.lit(last_day))
        )
    return rows
