"""Raw feed responses: landing them unchanged, and parsing them into features.

A raw response is one GeoJSON FeatureCollection for one requested window.
Landing keeps the bytes as they came, one landing per window, a later fetch of
the same window replacing the earlier one. Parsing is a ``from_json`` with a
declared schema, so each executor parses its own documents and only the
needed fields are materialised. A body that is not JSON or has no
``features`` key fails on its own and is reported; an empty list is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow import schemas
from seisflow.functions.timefmt import landing_name
from seisflow.sources.store import table_exists

# The raw landing table: one row per landed window.
LANDING = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landing_name", T.StringType()),
    ]
)

MALFORMED_JSON = "malformed JSON"
NO_FEATURES = "no features list"


def parse_documents(docs: DataFrame) -> DataFrame:
    """Documents with their parsed ``features`` instead of the payload.

    A body that yields none has a ``reason``: it is not JSON, or it is JSON
    without a ``features`` list. Store the result to use it more than once, as
    parsing is most of the work."""
    parsed = F.from_json(F.col("payload"), schemas.FEATURE_COLLECTION, {"mode": "PERMISSIVE"})
    return docs.withColumn("features", parsed["features"]).select(
        "doc_id",
        "window_start",
        "window_end",
        "fetched_at",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "features",
        F.when(F.col("features").isNotNull(), F.lit(None))
        .when(F.json_object_keys("payload").isNull(), F.lit(MALFORMED_JSON))
        .otherwise(F.lit(NO_FEATURES))
        .alias("reason"),
    )


def failed_documents(parsed: DataFrame) -> DataFrame:
    """Documents of :func:`parse_documents` that yield nothing, with why."""
    return parsed.where(F.col("reason").isNotNull()).drop("features")


def unparseable_documents(docs: DataFrame) -> DataFrame:
    """Raw documents that do not parse, with the reason, for re-fetching."""
    return failed_documents(parse_documents(docs))


def document_features(parsed: DataFrame) -> DataFrame:
    """One row per feature of each parsed document, in document order."""
    return parsed.where(F.col("features").isNotNull()).select(
        "doc_id",
        "window_start",
        "window_end",
        "fetched_at",
        F.posexplode("features").alias("feature_index", "f"),
    ).select(
        "doc_id",
        F.col("feature_index").cast("int").alias("feature_index"),
        "window_start",
        "window_end",
        "fetched_at",
        F.col("f.id").alias("feature_id"),
        F.col("f.geometry.coordinates").alias("coordinates"),
        F.col("f.properties.mag").alias("mag"),
        F.col("f.properties.time").alias("time"),
        F.col("f.properties.alert").alias("alert"),
        F.col("f.properties.sig").alias("sig"),
        F.col("f.geometry").alias("geometry"),
        F.col("f.properties").alias("properties"),
    )


def feature_rows(parsed: DataFrame) -> DataFrame:
    """One row per feature of parsed documents, with its flat columns only."""
    return document_features(parsed).drop("geometry", "properties")


def parse_feed_documents(docs: DataFrame) -> DataFrame:
    return feature_rows(parse_documents(docs))


def as_feed_features(rows: DataFrame) -> DataFrame:
    """Parsed document features in the flattened feed layout, so the same
    cleaning, validation and merge apply. ``doc_id`` is kept: each document
    is a landing of its own."""
    return rows.select(
        "feature_id", "window_start", "window_end", "fetched_at", "geometry", "properties", "doc_id"
    )


def latest_per_window(docs: DataFrame) -> DataFrame:
    """The document each window's landing holds: the latest fetch (ties:
    larger doc id). Winners are picked on (fetched_at, doc_id) alone, then
    joined back, so payloads never enter the aggregation."""
    winners = docs.groupBy("window_start", "window_end").agg(
        F.max(F.struct("fetched_at", "doc_id")).alias("w")
    ).select(F.col("w.doc_id").alias("doc_id"))
    return docs.join(winners, "doc_id", "left_semi")


def landing_rows(docs: DataFrame) -> DataFrame:
    """The landing table's rows: name, window, document and exact payload."""
    return latest_per_window(docs).select(
        landing_name(F.col("window_start"), F.col("window_end")).alias("landing_name"),
        "window_start",
        "window_end",
        "doc_id",
        "fetched_at",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )


def land_documents(docs: DataFrame, path: str) -> None:
    """Write each window's payload under its landing name. A landing already
    there is replaced unless it was fetched later; others are left alone."""
    rows = landing_rows(docs)
    spark = docs.sparkSession
    if table_exists(spark, path):
        landed = spark.read.schema(LANDING).parquet(path).select(
            "landing_name", F.struct("fetched_at", "doc_id").alias("landed")
        )
        rows = rows.join(landed, "landing_name", "left").where(
            F.col("landed").isNull() | (F.struct("fetched_at", "doc_id") >= F.col("landed"))
        ).drop("landed")
    rows.repartition("landing_name").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("landing_name").parquet(path)
