"""Flattening, cleaning, quarantine and the scalar conversions."""

import math

from pyspark.sql import functions as F

from seisflow.functions.geo import point_wkt
from seisflow.functions.magnitude import is_classified, magnitude_category
from seisflow.functions.timefmt import iso_offset_text, landing_name
from seisflow.operators.clean import (
    drop_incomplete,
    flatten_features,
    rejected_features,
    validate_landings,
)
from tests.helpers import feature, features_df, ts


def test_one_feature_becomes_one_row(spark):
    # A made-up feature: id eq123 at (-120.5, 34.2), 10 km deep.
    df = features_df(spark, [feature("eq123", [-120.5, 34.2, 10.0], 5.4, 1700000000000, sig=1)])
    row = drop_incomplete(df).select(
        "*",
        point_wkt(F.col("lon"), F.col("lat")).alias("wkt"),
        iso_offset_text(F.col("time")).alias("time_text"),
    ).collect()[0]
    assert row.earthquake_id == "eq123"
    assert row.wkt == "POINT(-120.5 34.2)"
    assert row.depth == 10.0 and row.magnitude == 5.4 and row.significance == 1
    assert row.alert is None
    assert row.time_text == "2023-11-14T22:13:20+00:00"


def test_cleaning_rules(spark):
    t = 1704100000000
    rows = [
        feature(None, [1.0, 2.0, 3.0], 3.0, t),            # null id
        feature("a1", [None, 2.0, 3.0], 3.0, t),           # null longitude
        feature("a2", [1.0, 2.0, None], 3.0, t),           # null depth
        feature("a3", [1.0, 2.0, 3.0], None, t),           # null magnitude
        feature("a4", [1.0, 2.0, 3.0], 3.0, None),         # null time
        feature("a5", None, 3.0, t),                       # null geometry
        feature("a6", [1.0, 2.0], 3.0, t),                 # two coordinates
        feature("a7", [1.0, 2.0, 3.0, 4.0], 3.0, t),       # four coordinates
        feature("a8", [1.0, 2.0, 3.0], float("nan"), t),   # NaN magnitude
        feature("k1", [1.0, 2.0, -1.2], 0.0, t),           # kept: zero magnitude, negative depth
        feature("k2", [-120.0, 34.0, 10.0], -0.5, t, sig=None),  # kept: negative magnitude, null sig
        feature("k2", [-120.0, 34.0, 10.0], -0.5, t, sig=None),  # an exact repeat stays
    ]
    df = features_df(spark, rows)
    kept = drop_incomplete(df).collect()
    assert sorted(r.earthquake_id for r in kept) == ["k1", "k2", "k2"]
    rejected = {r.feature_id: r.reject_reason for r in rejected_features(df).collect() if r.feature_id}
    assert rejected["a5"] == "missing geometry"
    assert rejected["a6"] == rejected["a7"] == "wrong coordinate count"
    assert rejected["a1"] == rejected["a4"] == "null required value"
    assert rejected["a8"] == "NaN value"
    assert rejected_features(df).count() + len(kept) == len(rows)
    flat = flatten_features(df).collect()
    assert len(flat) == len(rows)
    counts = {r.earthquake_id: r.coordinate_count for r in flat}
    assert counts["a5"] is None and counts["a6"] == 2 and counts["a7"] == 4
    wkt = drop_incomplete(df).where("earthquake_id = 'k2'").select(
        point_wkt(F.col("lon"), F.col("lat")).alias("w")
    ).first().w
    assert wkt == "POINT(-120.0 34.0)"


def test_landing_with_null_significance_fails_whole(spark):
    w1 = (ts(2024, 1, 1), ts(2024, 1, 2))
    w2 = (ts(2024, 1, 2), ts(2024, 1, 3))
    t = 1704100000000
    rows = [
        feature("a", [1.0, 2.0, 3.0], 3.0, t, window=w1),
        feature("b", [1.0, 2.0, 3.0], 3.0, t, window=w1, sig=None),
        feature("c", [1.0, 2.0, 3.0], 3.0, t, window=w2),
    ]
    report = {r.window_start: r for r in validate_landings(drop_incomplete(features_df(spark, rows))).collect()}
    assert report[w1[0].replace(tzinfo=None)].passed is False
    assert report[w1[0].replace(tzinfo=None)].null_significance == 1
    assert report[w2[0].replace(tzinfo=None)].passed is True


def test_magnitude_classes(spark):
    values = [2.99, 3.0, 3.99, 4.0, 5.0, 6.0, 7.0, 7.99, 8.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    got = {
        r.m: r.c
        for r in df.where(is_classified(F.col("m"))).select("m", magnitude_category(F.col("m")).alias("c")).collect()
    }
    assert got == {
        3.0: "Minor", 3.99: "Minor", 4.0: "Light", 5.0: "Moderate",
        6.0: "Strong", 7.0: "Major", 7.99: "Major", 8.0: "Great",
    }
    assert not any(isinstance(k, float) and math.isnan(k) for k in got)


def test_time_text_and_landing_names(spark):
    df = spark.createDataFrame(
        [(1700000000123, ts(2025, 1, 1), ts(2025, 1, 2)), (-1500, ts(2025, 1, 1, 6), ts(2025, 1, 1, 12))],
        "ms long, ws timestamp, we timestamp",
    )
    rows = df.select(
        iso_offset_text(F.timestamp_millis("ms")).alias("t"), landing_name(F.col("ws"), F.col("we")).alias("n")
    ).collect()
    assert rows[0].t == "2023-11-14T22:13:20.123000+00:00"
    assert rows[0].n == "earthquake_20250101-20250102.json"
    assert rows[1].t == "1969-12-31T23:59:58.500000+00:00"
    assert rows[1].n == "earthquake_202501010600-202501011200.json"
