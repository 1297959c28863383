"""Flattening, cleaning and validation of feed features.

A feed row is *clean* when it has a geometry with exactly three coordinates and
non-null, non-NaN id, longitude, latitude, depth, magnitude and time. Zero and
negative values pass; a null alert or significance passes cleaning. Every later
job works on clean rows. Rows that fail are not dropped silently: they are
quarantined with the first check they failed.

A *landing* is one fetch of one window: the rows sharing window bounds and the
UTC date they were fetched. A landing whose clean rows miss a required stored
column (significance) fails as a whole and merges nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.functions.timefmt import event_time, utc_date
from seisflow.schemas import CLEAN_COLUMNS

# Reasons a feed row is quarantined, in the order they are checked.
MISSING_GEOMETRY = "missing geometry"
WRONG_COORDINATE_COUNT = "wrong coordinate count"
NULL_REQUIRED_VALUE = "null required value"
NAN_VALUE = "NaN value"

LANDING_COLUMNS = ["window_start", "window_end", "fetch_date"]


def _flat_columns() -> list[Column]:
    """Typed event columns of a feed row. Coordinates are read by position
    with ``get``, which gives null past the end of a short list instead of
    failing."""
    coords = F.col("geometry.coordinates")
    return [
        F.col("feature_id").alias("earthquake_id"),
        F.get(coords, 0).alias("lon"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 2).alias("depth"),
        F.col("properties.mag").alias("magnitude"),
        event_time(F.col("properties.time")).alias("time"),
        F.col("properties.alert").alias("alert"),
        F.col("properties.sig").alias("significance"),
    ]


def flatten_features(features: DataFrame) -> DataFrame:
    """One typed row per feed row; nothing is dropped or rewritten."""
    coords = F.col("geometry.coordinates")
    return features.select(
        *_flat_columns(),
        "window_start",
        "window_end",
        "fetched_at",
        F.when(coords.isNotNull(), F.size(coords)).cast("int").alias("coordinate_count"),
    )


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def reject_reason(
    coordinates: Column,
    earthquake_id: Column,
    lon: Column,
    lat: Column,
    depth: Column,
    magnitude: Column,
    time: Column,
) -> Column:
    """The first failed cleaning check, or null for a clean row."""
    numeric = [lon, lat, depth, magnitude]
    return (
        F.when(coordinates.isNull(), F.lit(MISSING_GEOMETRY))
        .when(F.size(coordinates) != 3, F.lit(WRONG_COORDINATE_COUNT))
        .when(_any([c.isNull() for c in [earthquake_id, time, *numeric]]), F.lit(NULL_REQUIRED_VALUE))
        .when(_any([F.isnan(c) for c in numeric]), F.lit(NAN_VALUE))
    )


def classify_features(features: DataFrame) -> DataFrame:
    """Raw feed rows with their flattened columns and ``reject_reason``.

    One pass serves both outputs: clean rows (reason null) and quarantined rows
    (reason set, with the raw geometry and properties kept for replay).
    """
    return features.select("*", *_flat_columns()).withColumn(
        "reject_reason",
        reject_reason(
            F.col("geometry.coordinates"),
            F.col("earthquake_id"),
            F.col("lon"),
            F.col("lat"),
            F.col("depth"),
            F.col("magnitude"),
            F.col("time"),
        ),
    )


def clean_rows(classified: DataFrame) -> DataFrame:
    """Clean rows of :func:`classify_features`, in the flattened layout."""
    return classified.where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantined rows of :func:`classify_features`, raw columns plus reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "feature_id",
        "window_start",
        "window_end",
        "fetched_at",
        "geometry",
        "properties",
        "reject_reason",
    )


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Clean feed rows, repeats kept, values copied unchanged."""
    return clean_rows(classify_features(features))


def rejected_features(features: DataFrame) -> DataFrame:
    """Feed rows :func:`drop_incomplete` removes, each with its reason."""
    return rejected_rows(classify_features(features))


def with_landing(rows: DataFrame) -> DataFrame:
    """Add ``fetch_date``, the UTC date of ``fetched_at``, which with the window
    bounds identifies a landing."""
    return rows.withColumn("fetch_date", utc_date(F.col("fetched_at")))


def validate_landings(clean: DataFrame, landing: list[str] = LANDING_COLUMNS) -> DataFrame:
    """Pass or fail each landing of clean rows as a whole.

    One row per landing (the ``landing`` columns) with at least one clean row:
    ``kept_rows``, ``null_significance`` and ``passed``. A single aggregate
    with partial aggregation; the result has one row per landing.
    """
    rows = clean if "fetch_date" in clean.columns else with_landing(clean)
    return (
        rows.groupBy(*landing)
        .agg(
            F.count(F.lit(1)).alias("kept_rows"),
            F.count_if(F.col("significance").isNull()).alias("null_significance"),
        )
        .withColumn("passed", F.col("null_significance") == 0)
    )
