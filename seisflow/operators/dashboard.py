"""Datasets behind the dashboard charts, read from the summary tables.

The summaries are small pre-aggregates, so these run in one shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTRIBUTION_DIMENSIONS = ["magnitude_category", "country", "continent"]


def weighted_magnitude(daily: DataFrame, *keys: str) -> DataFrame:
    """Event count and count-weighted mean of daily mean magnitudes per
    ``keys``; equal to the plain mean over the underlying events."""
    return daily.groupBy(*keys).agg(
        F.sum("earthquakes_count").cast("long").alias("earthquakes_count"),
        F.try_divide(
            F.sum(F.col("avg_magnitude") * F.col("earthquakes_count")),
            F.sum("earthquakes_count"),
        ).alias("avg_magnitude"),
    )


def continent_magnitude_series(daily: DataFrame) -> DataFrame:
    """Mean magnitude per continent and day for the time-series chart."""
    return weighted_magnitude(daily, "continent", "day_ts")


def country_avg_magnitude(daily: DataFrame) -> DataFrame:
    """Mean magnitude per country over all days for the bar chart."""
    return weighted_magnitude(daily, "country")


def event_distribution(magnitudes: DataFrame) -> DataFrame:
    """Pie-chart shares by magnitude class, by country and by continent.

    One pass with grouping sets; ``grouping_id`` tells the dimension apart, so
    a null continent is its own slice and never confused with a rolled-up row.
    """
    grouped = magnitudes.groupingSets(
        [[c] for c in DISTRIBUTION_DIMENSIONS], *DISTRIBUTION_DIMENSIONS
    ).agg(F.sum("earthquake_count").cast("long").alias("events"), F.grouping_id().alias("gid"))
    # grouping_id sets a bit for each column left out, first column highest.
    n = len(DISTRIBUTION_DIMENSIONS)
    dimension = None
    label = None
    for i, name in enumerate(DISTRIBUTION_DIMENSIONS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("gid") == gid
        dimension = F.when(cond, F.lit(name)) if dimension is None else dimension.when(cond, F.lit(name))
        label = F.when(cond, F.col(name)) if label is None else label.when(cond, F.col(name))
    total = F.sum("events").over(Window.partitionBy("dimension"))
    return (
        grouped.select(dimension.alias("dimension"), label.cast("string").alias("label"), "events")
        .withColumn("share", F.col("events") / total)
    )
