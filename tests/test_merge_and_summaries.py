"""Insert-only merge, upsert, and both ways of maintaining the daily summary."""

import datetime as dt
import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from seisflow.operators.dashboard import continent_magnitude_series
from seisflow.operators.geocode import build_index
from seisflow.operators.merge import rows_to_insert
from seisflow.operators.summaries import DuplicateKeyError, upsert_daily
from seisflow.plans.warehouse import Warehouse
from seisflow.schemas import FACT_COLUMNS
from seisflow.session import new_run_dir
from seisflow.sources.store import join_path
from tests.helpers import facts_df, fact, feature, features_df, millis, ts
from tests.test_geocode import BOUNDARY_SCHEMA, SHAPES

T1, T2 = ts(2024, 1, 5, 10), ts(2024, 1, 5, 11)


def _source(spark, rows):
    # rows: (id, time, magnitude, window_start, fetched_at)
    return spark.createDataFrame(
        [(i, t, m, ws, ws + dt.timedelta(days=1), f) for i, t, m, ws, f in rows],
        "earthquake_id string, time timestamp, magnitude double, window_start timestamp, "
        "window_end timestamp, fetched_at timestamp",
    )


def test_insert_only_merge(spark):
    ws = ts(2024, 1, 5)
    f = ts(2024, 1, 6, 1)
    target = _source(spark, [("a", T1, 5.0, ws, f)])
    source = _source(
        spark, [("a", T1, 5.2, ws, f), ("a", T2, 5.2, ws, f), ("b", T1, 3.0, ws, f), ("b", T1, 3.0, ws, f)]
    )
    added = rows_to_insert(source, target).select("earthquake_id", "time", "magnitude").collect()
    assert sorted((r.earthquake_id, r.time.hour, r.magnitude) for r in added) == [
        ("a", 11, 5.2), ("b", 10, 3.0), ("b", 10, 3.0)
    ]
    merged = target.unionByName(rows_to_insert(source, target).select(*target.columns))
    assert merged.count() == 4
    assert rows_to_insert(source, merged).count() == 0


def test_earliest_landing_wins(spark):
    ws1, ws2 = ts(2024, 1, 5), ts(2024, 1, 6)
    source = _source(
        spark,
        [
            ("a", T1, 5.5, ws2, ts(2024, 1, 7, 1)),   # revised later
            ("a", T1, 5.0, ws1, ts(2024, 1, 6, 1)),   # first fetch
            ("a", T1, 5.0, ws1, ts(2024, 1, 6, 2)),   # same landing, repeated
        ],
    )
    empty = source.limit(0)
    got = sorted(r.magnitude for r in rows_to_insert(source, empty).collect())
    assert got == [5.0, 5.0]


@pytest.fixture
def boundaries(spark):
    return build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA))


def _landings():
    w = [(ts(2024, 1, d), ts(2024, 1, d + 1)) for d in (5, 6, 7)]
    t_a, t_b, t_c = millis(T1), millis(T2), millis(ts(2024, 1, 6, 3))
    return [
        [feature("a", [2.0, 2.0, 5.0], 5.0, t_a, window=w[0]), feature("b", [13.0, 5.0, 5.0], 3.0, t_b, window=w[0])],
        [feature("a", [2.0, 2.0, 5.0], 5.5, t_a, window=w[1]), feature("c", [45.0, 5.0, 1.0], 4.0, t_c, window=w[1]),
         feature("c", [45.0, 5.0, 1.0], 4.0, t_c, window=w[1])],
        [feature("b", [13.0, 5.0, 5.0], 3.1, t_b, window=w[2]), feature("d", [2.0, 3.0, 1.0], 2.0, t_c, window=w[2], sig=None)],
    ]


def _table(wh):
    return sorted(
        tuple(r) for r in wh.read_facts().select("earthquake_id", "magnitude", "country", "continent").collect()
    )


def test_batch_equals_landings_in_order_and_rerun_adds_nothing(spark, tmp_path, boundaries):
    landings = _landings()
    batch = Warehouse(spark, str(tmp_path / "batch"))
    report = batch.ingest(features_df(spark, [r for l in landings for r in l]), boundaries)
    assert report.failed_landings == 1
    one_by_one = Warehouse(spark, str(tmp_path / "seq"))
    for rows in landings:
        one_by_one.ingest(features_df(spark, rows), boundaries)
    assert _table(batch) == _table(one_by_one)
    assert _table(batch) == [
        ("a", 5.0, "Alpha", "A"), ("b", 3.0, "Unknown", None), ("c", 4.0, "Wedge", "W"), ("c", 4.0, "Wedge", "W")
    ]
    batch.ingest(features_df(spark, [r for l in landings for r in l]), boundaries)
    assert _table(batch) == _table(one_by_one)
    assert batch.read_quarantine().count() == 0


def _fixture_loads():
    load1 = [fact("e1", ts(2024, 1, 1, 12), 2.0), fact("e2", ts(2024, 1, 2), 4.0), fact("e3", ts(2024, 1, 2, 6), 6.0)]
    load2 = [fact("e4", ts(2024, 1, 1, 18), 4.0), fact("e5", ts(2024, 1, 2, 18), 8.0), fact("e6", ts(2024, 1, 3, 9), 3.0)]
    return load1, load2


def _summary(wh):
    return {
        r.day_ts.day: (r.earthquakes_count, round(r.avg_magnitude, 6)) for r in wh.daily.read().collect()
    }


def test_high_water_mark_and_touched_days(spark, tmp_path):
    load1, load2 = _fixture_loads()
    days = sorted({t[4].date() for t in load2})
    results = {}
    for mode in ("high_water_mark", "touched_days"):
        wh = Warehouse(spark, str(tmp_path / mode))
        wh.seed_facts(facts_df(spark, load1))
        wh.refresh_daily(None)
        assert _summary(wh) == {1: (1, 2.0), 2: (2, 5.0)}
        wh.facts.append(facts_df(spark, load2))
        if mode == "high_water_mark":
            wh.refresh_daily_high_water()
        else:
            wh.refresh_daily(days)
        results[mode] = _summary(wh)
    assert results["high_water_mark"] == {1: (1, 2.0), 2: (2, 7.0), 3: (1, 3.0)}
    assert results["touched_days"] == {1: (2, 3.0), 2: (3, 6.0), 3: (1, 3.0)}


def test_empty_target_is_a_full_build(spark, tmp_path):
    load1, load2 = _fixture_loads()
    wh = Warehouse(spark, str(tmp_path / "empty"))
    wh.seed_facts(facts_df(spark, load1 + load2))
    wh.refresh_daily_high_water()
    assert _summary(wh) == {1: (2, 3.0), 2: (3, 6.0), 3: (1, 3.0)}


def test_weekly_refresh_finds_stale_days_and_is_idempotent(spark, tmp_path):
    load1, load2 = _fixture_loads()
    wh = Warehouse(spark, str(tmp_path / "weekly"))
    wh.seed_facts(facts_df(spark, load1))
    wh.refresh_summaries()
    wh.facts.append(facts_df(spark, load2))
    wh.refresh_summaries()
    assert _summary(wh) == {1: (2, 3.0), 2: (3, 6.0), 3: (1, 3.0)}
    before = sorted(tuple(r) for r in wh.magnitude.read().collect())
    wh.refresh_summaries()
    assert _summary(wh) == {1: (2, 3.0), 2: (3, 6.0), 3: (1, 3.0)}
    assert sorted(tuple(r) for r in wh.magnitude.read().collect()) == before


def test_upsert_fails_on_duplicate_keys(spark):
    target = facts_df(spark, [fact("e1", ts(2024, 1, 1), 3.0)])
    from seisflow.operators.summaries import daily_summary

    t = daily_summary(target)
    delta = daily_summary(
        facts_df(spark, [fact("x", ts(2024, 1, 1), 3.0, continent="A"), fact("y", ts(2024, 1, 1), 3.0, continent="B")])
    )
    with pytest.raises(DuplicateKeyError):
        upsert_daily(t, delta)


def test_weighted_mean(spark):
    daily = spark.createDataFrame(
        [("X", "C", ts(2024, 1, 1), 1, 6.0, 0.0, 0.0), ("Y", "C", ts(2024, 1, 1), 3, 2.0, 0.0, 0.0)],
        "country string, continent string, day_ts timestamp, earthquakes_count long, "
        "avg_magnitude double, avg_depth double, avg_significance double",
    )
    row = continent_magnitude_series(daily).first()
    assert row.earthquakes_count == 4 and row.avg_magnitude == pytest.approx(3.0)


def test_fact_layout_reads_back_the_same_rows(spark, tmp_path):
    rows = [fact("e1", ts(2024, 1, 1, 12), 2.0), fact("e1", ts(2024, 1, 1, 12), 2.0), fact("e2", ts(2024, 1, 3), 4.0)]
    wh = Warehouse(spark, str(tmp_path / "layout"))
    wh.seed_facts(facts_df(spark, rows))
    back = wh.read_facts()
    assert sorted(back.select(*FACT_COLUMNS).collect()) == sorted(facts_df(spark, rows).collect())
    assert {r.event_date.day for r in back.select("event_date").distinct().collect()} == {1, 3}
    pruned = wh.facts.read_days([dt.date(2024, 1, 3)])
    assert pruned.count() == 1
    assert pruned.where(F.col("earthquake_id") == "e1").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_magnitude_summary_from_daily_class_counts(spark, data_root, scale):
    import os

    from seisflow.operators.summaries import daily_rollup, magnitude_from_rollup, magnitude_summary
    from seisflow.sources import tables

    facts = tables.history(spark, os.path.join(data_root, scale))
    direct = sorted((tuple(r) for r in magnitude_summary(facts).collect()), key=repr)
    rolled = sorted((tuple(r) for r in magnitude_from_rollup(daily_rollup(facts)).collect()), key=repr)
    assert direct == rolled


def test_high_water_rows_do_not_feed_the_magnitude_summary(spark, tmp_path):
    load1, load2 = _fixture_loads()
    wh = Warehouse(spark, str(tmp_path / "hwm_mag"))
    wh.seed_facts(facts_df(spark, load1))
    wh.refresh_daily(None)
    wh.facts.append(facts_df(spark, load2))
    wh.refresh_daily_high_water()
    wh.refresh_magnitude()
    got = {(r.magnitude_category): r.earthquake_count for r in wh.magnitude.read().collect()}
    # Built from the fact table: the late and midnight events are counted.
    assert got == {"Minor": 1, "Light": 2, "Strong": 1, "Great": 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weighted_series_equals_plain_mean_of_events(spark, data_root, scale):
    import math
    import os

    from seisflow.plans import reports
    from tests.sqlcheck import duck

    data_dir = os.path.join(data_root, scale)
    plain = {
        (c, d): (n, m)
        for c, d, n, m in duck(data_dir).execute(
            "SELECT continent, date_trunc('day', time AT TIME ZONE 'UTC') AS d, count(*), avg(magnitude) "
            "FROM quake_history WHERE country IS NOT NULL GROUP BY continent, d"
        ).fetchall()
    }
    got = reports.continent_magnitude_series(spark, data_dir).collect()
    assert len(got) == len(plain)
    for r in got:
        n, m = plain[(r.continent, r.day_ts)]
        assert r.earthquakes_count == n
        assert (math.isnan(m) and math.isnan(r.avg_magnitude)) or r.avg_magnitude == pytest.approx(m, rel=1e-9)


def test_regeocode_rewrites_only_changed_days(spark, tmp_path, boundaries):
    rows = [
        fact("r1", ts(2024, 4, 1, 1), 3.0, country="Alpha", continent="A", lon=2.0, lat=2.0),
        fact("r2", ts(2024, 4, 2, 1), 3.0, country="Beta", continent="B", lon=2.0, lat=3.0),  # wrong country
        fact("r3", ts(2024, 4, 3, 1), 3.0, country=None, continent=None, lon=13.0, lat=5.0),  # legacy row
    ]
    wh = Warehouse(spark, str(tmp_path / "regeo"))
    wh.seed_facts(facts_df(spark, rows))
    before = {f for f in wh.read_facts().inputFiles() if "event_date=2024-04-01" in f}
    out = {r.earthquake_id: r for r in wh.regeocode(boundaries).collect()}
    assert not out["r1"].changed
    assert out["r2"].changed and out["r2"].country == "Alpha" and out["r2"].old_country == "Beta"
    assert out["r3"].changed and out["r3"].country == "Unknown" and out["r3"].old_country is None
    stored = {r.earthquake_id: r.country for r in wh.read_facts().collect()}
    assert stored == {"r1": "Alpha", "r2": "Alpha", "r3": "Unknown"}
    after = {f for f in wh.read_facts().inputFiles() if "event_date=2024-04-01" in f}
    assert before == after


def test_empty_batch_changes_nothing(spark, tmp_path, boundaries):
    wh = Warehouse(spark, str(tmp_path / "empty_batch"))
    wh.seed_facts(facts_df(spark, [fact("e1", ts(2024, 1, 1, 12), 2.0)]))
    report = wh.ingest(features_df(spark, []), boundaries)
    assert report.touched_days == [] and report.failed_landings == 0
    assert wh.read_facts().count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distribution_shares_sum_to_one(spark, data_root, scale):
    import os

    from seisflow.plans import reports

    rows = reports.event_distribution(spark, os.path.join(data_root, scale)).collect()
    totals, shares = {}, {}
    for r in rows:
        totals[r.dimension] = totals.get(r.dimension, 0) + r.events
        shares[r.dimension] = shares.get(r.dimension, 0.0) + r.share
    assert set(totals) == {"magnitude_category", "country", "continent"}
    assert len(set(totals.values())) == 1
    assert all(s == pytest.approx(1.0) for s in shares.values())
    assert sum(1 for r in rows if r.dimension == "continent" and r.label is None) <= 1


def test_regeocoding_brings_both_summaries_in_line(spark, tmp_path):
    from seisflow.operators.summaries import daily_summary, magnitude_summary

    load1, _ = _fixture_loads()
    wh = Warehouse(spark, str(tmp_path / "regeocoded"))
    wh.seed_facts(facts_df(spark, load1))
    wh.refresh_summaries()
    ring = [(-180.0, -85.0), (180.0, -85.0), (180.0, 85.0), (-180.0, 85.0), (-180.0, -85.0)]
    everywhere = spark.createDataFrame(
        [(1, "Newland", "Everywhere", "NEW", [ring])],
        "shape_id long, country string, continent string, iso_code string,"
        " rings array<array<struct<lon:double,lat:double>>>",
    )
    assert wh.regeocode(build_index(everywhere)).where("changed").count() > 0
    facts = wh.read_facts()
    assert {r.country for r in wh.daily.read().collect()} == {"Newland"}
    assert sorted(wh.daily.read().collect()) == sorted(daily_summary(facts).collect())
    assert sorted(wh.magnitude.read().collect()) == sorted(magnitude_summary(facts).collect())


def test_a_refresh_reads_facts_of_touched_days_only(spark):
    wh = Warehouse(spark, new_run_dir(spark, "touched_days_only"))
    days = [ts(2024, 1, d, 5) for d in (1, 2, 3)]
    wh.seed_facts(facts_df(spark, [fact(f"e{k}", t, 3.0 + k) for k, t in enumerate(days)]))
    wh.refresh_daily(None)
    untouched = urlparse(join_path(wh.facts.path, "event_date=2024-01-01")).path
    for name in os.listdir(untouched):
        if name.endswith(".parquet"):  # damaged on purpose: reading it fails
            with open(os.path.join(untouched, name), "wb") as out:
                out.write(b"unreadable")
    wh.facts.append(facts_df(spark, [fact("late", ts(2024, 1, 2, 9), 6.5)]))
    wh.refresh_daily([ts(2024, 1, 2).date()])
    wh.refresh_magnitude(daily_is_current=True)
    found = {(r.magnitude_category, r.earthquake_count) for r in wh.magnitude.read().collect()}
    assert found == {("Minor", 1), ("Light", 1), ("Moderate", 1), ("Strong", 1)}


def test_magnitudes_come_from_the_facts_after_a_high_water_refresh(spark):
    wh = Warehouse(spark, new_run_dir(spark, "high_water_gaps"))
    wh.seed_facts(facts_df(spark, [fact("a", ts(2024, 1, 2, 5), 3.0)]))
    wh.refresh_daily(None)
    wh.facts.append(facts_df(spark, [fact("late", ts(2024, 1, 1, 5), 4.0), fact("new", ts(2024, 1, 3, 5), 5.0)]))
    wh.refresh_daily_high_water()
    wh.refresh_magnitude(daily_is_current=True)
    assert sum(r.earthquake_count for r in wh.magnitude.read().collect()) == 3
    wh.refresh_daily(None)
    assert not wh.daily.has_gaps()
