"""Approximate reports stay within their stated error of the exact answers."""

import math
import os

import pytest

from seisflow.plans import reports
from tests.sqlcheck import duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_events_within_five_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = dict(
        duck(data_dir).execute(
            "SELECT country, count(DISTINCT earthquake_id) FROM quake_history "
            "WHERE country IS NOT NULL GROUP BY country"
        ).fetchall()
    )
    got = {r.country: r.approx_events for r in reports.approx_distinct_events_by_country(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = duck(data_dir).execute(
        "SELECT continent, magnitude FROM quake_history "
        "WHERE country IS NOT NULL AND NOT isnan(magnitude) ORDER BY continent, magnitude"
    ).fetchall()
    groups = {}
    for continent, magnitude in rows:
        groups.setdefault(continent, []).append(magnitude)
    got = {r.continent: r for r in reports.approx_magnitude_quantiles(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for continent, values in groups.items():
        row = got[continent]
        n = len(values)
        assert row.events == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (continent, q, value)
            closest = min(abs(r - target) for r in ranks)
            assert closest <= 0.01 * n, (continent, q, value, target)
