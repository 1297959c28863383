"""Explicit schemas for every table the jobs read or write.

Nothing is inferred: reading with a declared schema keeps nested JSON pruned to
the fields in use and makes a drifting input fail loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSITION = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

PROPERTIES = T.StructType(
    [
        T.StructField("mag", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("alert", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tsunami", T.IntegerType()),
        T.StructField("sig", T.LongType()),
        T.StructField("net", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

# One feed feature as fetched, with the window that returned it.
FEATURES = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("properties", PROPERTIES),
    ]
)

# One raw FeatureCollection response.
DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The feed request log.
FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload_bytes", T.LongType()),
    ]
)

# What the feed answered when a window was requested.
FEED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("answered_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Releases of country boundaries as zipped shapefiles.
BOUNDARY_ARCHIVES = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("released_on", T.DateType()),
        T.StructField("content", T.BinaryType()),
    ]
)

VERTEX = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

# Country boundary set: outer rings, holes and islands together (even-odd rule).
BOUNDARIES = T.StructType(
    [
        T.StructField("shape_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(VERTEX))),
    ]
)

# The stored event table. earthquake_id, position, depth, magnitude, time and
# significance are required; alert, country and continent may be null.
FACT = T.StructType(
    [
        T.StructField("earthquake_id", T.StringType()),
        T.StructField("position", POSITION),
        T.StructField("depth", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("alert", T.StringType()),
        T.StructField("significance", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT.fields]
REQUIRED_FACT_COLUMNS = [
    "earthquake_id",
    "position",
    "depth",
    "magnitude",
    "time",
    "significance",
]

DAILY_SUMMARY_COLUMNS = [
    "country",
    "continent",
    "day_ts",
    "earthquakes_count",
    "avg_magnitude",
    "avg_depth",
    "avg_significance",
]

MAGNITUDE_SUMMARY_COLUMNS = [
    "country",
    "continent",
    "magnitude_category",
    "earthquake_count",
]

# Columns of a flattened feed row, before and after cleaning.
CLEAN_COLUMNS = [
    "earthquake_id",
    "lon",
    "lat",
    "depth",
    "magnitude",
    "time",
    "alert",
    "significance",
    "window_start",
    "window_end",
    "fetched_at",
]

# What a FeatureCollection body is parsed with. Coordinates are read as
# doubles, so integer coordinates are widened; absent keys read as null.
FEATURE_COLLECTION = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("geometry", GEOMETRY),
                        T.StructField("properties", PROPERTIES),
                    ]
                )
            ),
        )
    ]
)
