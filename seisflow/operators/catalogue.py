"""The event catalogue as the feed states it now: one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators.clean import LANDING_COLUMNS, classify_features, validate_landings, with_landing
from seisflow.operators.geocode import BoundaryIndex, assign_country
from seisflow.schemas import FACT_COLUMNS

WITHDRAWN = "deleted"

# Which revision is current: the largest by these values, in this order.
_REVISION = [
    "fetched_at", "updated", "time", "magnitude", "lon", "lat", "depth", "significance", "alert", "status",
]
_STORED = ["time", "magnitude", "lon", "lat", "depth", "significance", "alert", "country", "continent"]


def current_catalogue(features: DataFrame, facts: DataFrame, index: BoundaryIndex) -> DataFrame:
    """Each event of the feed or the stored table once, in its latest revision.

    Feed rows count if they are clean and their landing passes validation; an
    event whose current status is ``deleted`` gives no row. Events that the
    feed lacks keep their stored values. Both inputs meet in one aggregation
    with partial aggregates, and only the winners are geocoded."""
    clean = with_landing(
        classify_features(features)
        .where(F.col("reject_reason").isNull())
        .withColumn("updated", F.col("properties.updated"))
        .withColumn("status", F.col("properties.status"))
    )
    passed = validate_landings(clean).where("passed").select(*LANDING_COLUMNS)
    feed = clean.join(passed, LANDING_COLUMNS, "left_semi").select(
        "earthquake_id", F.struct(*_REVISION).alias("feed")
    )
    stored = facts.withColumn("lon", F.col("position.lon")).withColumn("lat", F.col("position.lat")).select(
        "earthquake_id", F.struct(*_STORED).alias("stored")
    )
    latest = (
        feed.unionByName(stored, allowMissingColumns=True)
        .groupBy("earthquake_id")
        .agg(F.max("feed").alias("feed"), F.max("stored").alias("stored"))
        .where(F.col("feed").isNull() | ~F.col("feed.status").eqNullSafe(WITHDRAWN))
    )
    located = assign_country(
        latest.withColumn("lon", F.col("feed.lon")).withColumn("lat", F.col("feed.lat")), index
    )
    from_feed = F.col("feed").isNotNull()

    def current(name: str):
        return F.when(from_feed, F.col(f"feed.{name}")).otherwise(F.col(f"stored.{name}"))

    return located.select(
        "earthquake_id",
        F.struct(current("lon").alias("lon"), current("lat").alias("lat")).alias("position"),
        *[current(c).alias(c) for c in ("depth", "magnitude", "time", "alert", "significance")],
        *[
            F.when(from_feed, F.col(c)).otherwise(F.col(f"stored.{c}")).alias(c)
            for c in ("country", "continent")
        ],
    ).select(*FACT_COLUMNS)
