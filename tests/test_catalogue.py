"""Fetching, publishing and re-assigning the catalogue, and aftershocks.

All events, feed answers and boundaries, the unreadable ones too, are made up."""

import datetime as dt
import io
import json
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from seisflow import schemas
from seisflow.operators.aftershocks import _located, _parents, aftershock_parents
from seisflow.operators.catalogue import current_catalogue
from seisflow.operators.geocode import build_index
from seisflow.operators.summaries import daily_summary
from seisflow.plans import catalogue
from seisflow.plans.catalogue import latest_release
from seisflow.session import configure
from seisflow.sources.shapefile import decode_archives
from tests.helpers import fact, facts_df, feature, features_df, millis, ts
from tests.sqlcheck import diff, duck
from tests.test_geocode import BOUNDARY_SCHEMA, SHAPES, rect, ring
from tests.test_shapefile import _dbf, _shp


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (catalogue.aftershock_parents, catalogue.AFTERSHOCK_PARENTS_SQL),
        (catalogue.fetch_feed_windows, catalogue.FETCH_FEED_WINDOWS_SQL),
    ],
    ids=["aftershock_parents", "fetch_feed_windows"],
)
def test_matches_sql(spark, data_root, scale, query, sql):
    data_dir = os.path.join(data_root, scale)
    missing, extra = diff(query(spark, data_dir), duck(data_dir), sql)
    assert not missing and not extra


def test_aftershocks_across_the_antimeridian_and_near_a_pole(spark):
    day = ts(2024, 1, 1)
    later = day + dt.timedelta(days=3)
    rows = [
        fact("main", day, 7.0, lon=179.9, lat=0.0),
        fact("after", later, 5.0, lon=-179.9, lat=0.0),
        fact("smaller", day + dt.timedelta(days=1), 6.0, lon=-179.9, lat=0.0),
        fact("polar", day, 7.5, lon=0.0, lat=89.9),
        fact("polar-after", later, 4.0, lon=180.0, lat=89.9),
        fact("far", later, 4.0, lon=170.0, lat=0.0),
        fact("huge", later + dt.timedelta(days=1), 40.0, lon=10.0, lat=10.0),
        fact("anywhere", later + dt.timedelta(days=2), 2.0, lon=-100.0, lat=-50.0),
        fact("nan", day, float("nan"), lon=0.0, lat=0.0),
    ]
    got = {r.earthquake_id: r.parent_id for r in aftershock_parents(facts_df(spark, rows)).collect()}
    assert got == {
        "main": None, "after": "main", "smaller": "main", "polar": None, "polar-after": "polar", "far": None,
        "huge": None, "anywhere": "huge",
    }
    assert aftershock_parents(facts_df(spark, [])).count() == 0


def test_possible_parents_are_listed_in_few_cells(spark):
    rng = random.Random(6)
    rows = [
        (f"e{k}", ts(2024, 1, 1) + dt.timedelta(days=rng.uniform(0, 300)), rng.uniform(-180, 180), rng.uniform(-80, 80), 2 + rng.expovariate(2.3))
        for k in range(500)
    ]
    events = spark.createDataFrame(rows, "earthquake_id string, time timestamp, lon double, lat double, magnitude double")
    assert 500 <= _parents(_located(events)).count() < 4 * 500


def test_current_catalogue(spark):
    configure(spark)
    t = millis(ts(2024, 1, 1, 5))
    late = ts(2024, 1, 5)
    withdrawn = list(feature("gone", [2.0, 2.0, 1.0], 3.0, t, fetched=late))
    withdrawn[5] = withdrawn[5] | {"status": "deleted"}
    other = (ts(2024, 2, 1), ts(2024, 2, 2))
    rows = [
        feature("revised", [2.0, 2.0, 1.0], 3.0, t),
        feature("revised", [2.0, 2.0, 1.0], 4.0, t, fetched=late),
        feature("revised", [2.0, 2.0, 1.0], 4.0, t, fetched=late),
        feature("gone", [2.0, 2.0, 1.0], 3.0, t),
        tuple(withdrawn),
        # This landing fails: one of its rows has no significance.
        feature("kept", [2.0, 2.0, 1.0], 9.0, t, window=other),
        feature("bad", [2.0, 2.0, 1.0], 9.0, t, sig=None, window=other),
    ]
    stored = [
        fact("gone", ts(2024, 1, 1, 5), 3.0),
        fact("kept", ts(2024, 1, 1), 1.0, country="Old"),
        fact("kept", ts(2024, 1, 2), 2.0, country=None, continent=None),
    ]
    index = build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA))
    got = current_catalogue(features_df(spark, rows), facts_df(spark, stored), index).collect()
    assert sorted((r.earthquake_id, r.magnitude, r.country) for r in got) == [
        ("kept", 2.0, None), ("revised", 4.0, SHAPES[0][1]),
    ]


def _archive(shapes):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("b.shp", _shp(shapes))
        z.writestr("b.dbf", _dbf(shapes))
    return buf.getvalue()


def test_broken_archive_stops_no_other(spark):
    whole = _archive(SHAPES)
    rows = [(1, whole), (2, whole[: len(whole) // 2]), (3, None), (4, b"")]
    got = decode_archives(spark.createDataFrame(rows, "archive_id long, content binary")).collect()
    assert sorted(r.archive_id for r in got if r.error) == [2, 3, 4]
    assert [r.record_index for r in got if r.archive_id == 1] == list(range(len(SHAPES)))


def test_latest_release_wins_even_without_rings(spark):
    decoded = spark.createDataFrame(
        [(1, 0, 7, [[(0.0, 0.0)]]), (2, 0, 7, None), (3, 0, 7, [[(1.0, 1.0)]]), (1, 1, 8, None)],
        "archive_id long, record_index int, shape_id long, rings array<array<struct<lon:double,lat:double>>>",
    )
    new, old = dt.date(2024, 5, 1), dt.date(2024, 1, 1)
    archives = spark.createDataFrame([(1, new), (2, new), (3, old)], "archive_id long, released_on date")
    got = sorted((r.shape_id, r.archive_id) for r in latest_release(decoded, archives).collect())
    assert got == [(7, 2), (8, 1)]


def test_adopting_a_release_moves_stored_events(spark, tmp_path):
    def release(*shapes):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("b.shp", _shp(shapes))
            z.writestr("b.dbf", _dbf(shapes, with_ids=True))
        return buf.getvalue()

    west, middle, east = ([ring(rect(x, 0, x + 5, 5))] for x in (0, 30, 60))
    archives = [
        (1, "old.zip", dt.date(2024, 1, 1), release((1, "Alpha", "A", west), (2, "Beta", "B", middle), (3, "Gamma", "G", east))),
        (2, "new.zip", dt.date(2024, 6, 1), release((1, "Alpha", "A", middle), (2, "Beta", "B", west))),
        (3, "broken.zip", dt.date(2024, 7, 1), b"PK not an archive"),
    ]
    day, noon = ts(2024, 3, 1), ts(2024, 3, 1, 12)
    stored = [
        fact("w1", day, 2.0, country="Alpha", lon=2.0),
        fact("w2", noon, 4.0, country="Alpha", lon=3.0, depth=30.0),
        fact("m", day, 5.0, country="Beta", continent="B", lon=32.0),
        fact("e", day, 6.5, country="Nowhere", lon=62.0),
        fact("sea", day, 1.0, country="Alpha", lon=100.0),
        fact("sea", day, 1.0, country="Alpha", lon=100.0),
    ]
    spark.createDataFrame(archives, schemas.BOUNDARY_ARCHIVES).write.parquet(str(tmp_path / "country_boundary_archives.parquet"))
    facts_df(spark, stored).write.parquet(str(tmp_path / "quake_history.parquet"))
    got = catalogue.adopt_boundary_release(spark, str(tmp_path)).collect()
    assert {(r.country, r.continent, r.earthquakes_count, r.avg_magnitude, r.avg_depth) for r in got} == {
        ("Beta", "B", 2, 3.0, 20.0), ("Alpha", "A", 1, 5.0, 10.0), ("Gamma", "G", 1, 6.5, 10.0), ("Unknown", None, 2, 1.0, 10.0),
    }


def test_loaded_history_has_the_events_of_good_documents(spark, tmp_path):
    def body(*events):
        return json.dumps({"type": "FeatureCollection", "features": [
            {"type": "Feature", "id": i, "geometry": {"type": "Point", "coordinates": [lon, 2.0, 7.0]},
             "properties": {"mag": mag, "time": millis(when), "sig": sig, "type": "earthquake"}}
            for i, lon, mag, when, sig in events
        ]})

    days = [ts(2024, 3, k) for k in (1, 2, 3, 4, 5)]
    old = ts(1969, 12, 31, 23)
    first = body(("a", 2.0, 3.0, days[0], 10), ("old", -10.0, 5.0, old, 20), ("both", 2.0, 4.0, days[1], 30))
    responses = [
        (1, days[0], days[1], ts(2024, 4, 1, 1), 503, None),
        (2, days[0], days[1], ts(2024, 4, 1, 2), 200, first),
        (3, days[1], days[2], ts(2024, 4, 1, 3), 200, body(("both", 2.0, 9.0, days[1], 30), ("far", 80.0, 1.0, days[1], 5))),
        (4, days[2], days[3], ts(2024, 4, 1, 4), 200, body(("unrated", 2.0, 3.0, days[2], None), ("with it", 2.0, 3.0, days[2], 1))),
        (5, days[3], days[4], ts(2024, 4, 1, 5), 200, "{ not json"),
    ]
    spark.createDataFrame(responses, schemas.FEED_RESPONSES).write.parquet(str(tmp_path / "feed_responses.parquet"))
    shapes = spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA).withColumn("iso_code", F.lit(None).cast("string"))
    shapes.write.parquet(str(tmp_path / "country_shapes.parquet"))
    got = catalogue.load_catalogue_history(spark, str(tmp_path)).collect()
    assert sorted((r.earthquake_id, r.magnitude, r.country, r.significance, str(r.event_date)) for r in got) == [
        ("a", 3.0, "Alpha", 10, "2024-03-01"),
        ("both", 4.0, "Alpha", 30, "2024-03-02"),
        ("far", 1.0, "Unknown", 5, "2024-03-02"),
        ("old", 5.0, "Beta", 20, "1969-12-31"),
    ]


def test_adopting_a_release_counts_every_event_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stored = spark.read.parquet(os.path.join(data_dir, "quake_history.parquet")).count()
    got = catalogue.adopt_boundary_release(spark, data_dir)
    assert got.groupBy().sum("earthquakes_count").first()[0] == stored


def test_loaded_history_has_each_event_of_good_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    facts = catalogue.load_catalogue_history(spark, data_dir)
    assert facts.count() > 0
    assert facts.where("significance is null or country is null").count() == 0
    assert daily_summary(facts).groupBy().sum("earthquakes_count").first()[0] == facts.count()
