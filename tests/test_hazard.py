"""Hazard map, country rates and merged network reports against plain
calculations on small made-up catalogues."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from seisflow.operators.hazard import country_seismicity, hazard_map
from seisflow.operators.network_reports import _in_reach, _placed, merged_catalogue
from seisflow.plans.catalogue import _stored
from seisflow.session import new_run_dir
from tests.helpers import fact, facts_df, ts


def _km(a, b):
    h = math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    h += math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_hazard_map_crosses_the_antimeridian_and_the_poles(spark):
    shocks = [(179.9, 0.2, 5.0), (-180.0, 0.0, 4.0), (12.3, 89.5, 3.0), (0.0, -90.0, 6.0), (10.5, 45.5, 2.9), (10.5, 45.5, 3.1)]
    odd = [(None, 1.0, 5.0), (1.0, float("nan"), 5.0), (1.0, 1.0, None), (200.0, 1.0, 5.0)]
    df = spark.createDataFrame(shocks + odd, "lon double, lat double, magnitude double")
    found = {(r.lon, r.lat): r for r in hazard_map(df, F.lit(100.0)).collect()}
    for lon in range(-180, 180):
        for lat in range(-90, 91):
            near = [(_km((lon, lat), s), s[2]) for s in shocks if s[2] >= 3]
            near = [(km, m) for km, m in near if km <= 150]
            row = found.pop((lon, lat), None)
            assert bool(near) == (row is not None)
            if near:
                rate = 4 / math.pi * sum(math.exp(-((km / 50) ** 2)) for km, _ in near) * 365.25 / 100
                assert (row.main_shocks, row.max_magnitude) == (len(near), max(m for _, m in near))
                assert math.isclose(row.yearly_rate, rate, rel_tol=1e-9)
    assert not found


def test_country_rates(spark):
    rng = np.random.default_rng(5)
    sizes = np.round(rng.exponential(0.45, 900) + 2.5, 2).tolist()
    rows = [fact(f"a{k}", ts(2024, 1, 1 + k % 20), m) for k, m in enumerate(sizes)]
    rows += rows[:50]  # stored twice
    rows += [fact("b1", ts(2024, 1, 1), 0.65, "Beta"), fact("b2", ts(2024, 1, 31), -0.65, "Beta"), fact("b3", ts(2024, 1, 3), float("nan"), "Beta")]
    rows += [fact("n", ts(2024, 1, 1), 5.0, None)]
    found = {r.country: r for r in country_seismicity(facts_df(spark, rows)).collect()}
    assert set(found) == {"Alpha", "Beta"}
    beta, alpha = found["Beta"], found["Alpha"]
    assert (beta.events, beta.completeness, beta.complete_events) == (2, 0.9, 0)
    assert beta.b_value is None and beta.b_low is None and beta.yearly_m5 is None
    tenths = [math.floor(round(m * 100) / 10 + 0.5) for m in sizes]
    mode = max(set(tenths), key=lambda t: (tenths.count(t), t))
    complete = [t / 10 for t in tenths if t >= mode + 2]
    b = math.log10(math.e) / (sum(complete) / len(complete) - (mode + 2) / 10 + 0.05)
    assert (alpha.events, alpha.completeness, alpha.complete_events) == (900, (mode + 2) / 10, len(complete))
    assert math.isclose(alpha.b_value, b, rel_tol=1e-9) and alpha.b_low < b < alpha.b_high
    assert math.isclose(alpha.yearly_m5, len(complete) * 10 ** (b * ((mode + 2) / 10 - 5)) * 365.25 / 31, rel_tol=1e-9)


def _one_by_one(reports):
    """Groups found by going through all matches in order of closeness."""
    matches = []
    for x in reports:
        for y in reports:
            if x[0] < y[0] and x[0][:2] != y[0][:2]:
                apart, km = abs((x[1] - y[1]).total_seconds()), _km(x[2], y[2])
                if apart <= 16 and km <= 100:
                    matches.append((apart, km, x[0], y[0]))
    group = {r[0]: [r[0]] for r in reports}
    for _, _, a, b in sorted(matches):
        if not {i[:2] for i in group[a]} & {i[:2] for i in group[b]}:
            both = group[a] + group[b]
            group.update(dict.fromkeys(both, both))
    return {tuple(sorted(g)) for g in group.values()}


def test_network_reports_unite_as_one_by_one(spark):
    rng = random.Random(3)
    reports = []
    for k in range(120):
        lon, lat = rng.choice([(179.8, 10.0), (20.0, 89.7), (5.0, 5.0)])
        at = ts(2024, 1, 1) + dt.timedelta(seconds=rng.randint(0, 240), microseconds=rng.randint(0, 999_999))
        lon = (lon + rng.uniform(-0.6, 0.6) + 180) % 360 - 180
        reports.append((f"{rng.choice(['aa', 'bb', 'cc', 'dd'])}{k:03d}", at, (lon, lat + rng.uniform(-0.2, 0.2)), k % 7))
    rows = [fact(i, t, 4.0, lon=p[0], lat=p[1], sig=s) for i, t, p, s in reports]
    rows.append(fact("ee999", ts(2024, 1, 1), 4.0, lon=float("nan")))
    root, steps = new_run_dir(spark, "network_reports"), iter(range(1000))
    found = merged_catalogue(facts_df(spark, rows), lambda df: _stored(df, f"{root}/{next(steps)}")).collect()
    groups = _one_by_one(reports)
    assert {tuple(r.report_ids) for r in found} == groups | {("ee999",)}
    assert max(map(len, groups)) > 2
    significance = {r[0]: r[3] for r in reports} | {"ee999": 100}
    for r in found:
        assert r.reports == len(r.report_ids)
        assert r.earthquake_id == min(r.report_ids, key=lambda i: (-significance[i], i))


def test_network_reports_are_listed_in_few_cells(spark):
    rng = random.Random(4)
    rows = [
        fact(f"aa{k}", ts(2024, 1, 1) + dt.timedelta(seconds=rng.uniform(0, 1e6)), 4.0, lon=rng.uniform(-180, 180), lat=rng.uniform(-80, 80))
        for k in range(500)
    ]
    assert 500 <= _in_reach(_placed(facts_df(spark, rows))).count() < 3 * 500
