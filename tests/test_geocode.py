"""Nearest-country join: hand-made shapes with known answers, and random
points against an independent numpy brute force."""

import math

import numpy as np
import pytest

from seisflow.functions.geo import EARTH_RADIUS_M, LAT_LIMIT_DEG
from seisflow.operators.geocode import assign_country, build_index

BOUNDARY_SCHEMA = (
    "shape_id long, country string, continent string, "
    "rings array<array<struct<lon:double,lat:double>>>"
)


def rect(w, s, e, n):
    return [(w, s), (e, s), (e, n), (w, n), (w, s)]


def ring(points):
    return [{"lon": float(a), "lat": float(b)} for a, b in points]


# Invented shapes: Alpha has a hole, Wedge has a slanted edge, Delta touches
# the antimeridian, Omega's ring is left unclosed.
SHAPES = [
    (1, "Alpha", "A", [ring(rect(0, 0, 10, 10)), ring(rect(4, 4, 6, 6))]),
    (2, "Beta", "B", [ring(rect(-14, 0, -4, 10))]),
    (3, "Gamma", "G", [ring(rect(0, 60, 10, 70))]),
    (4, "Delta", "D", [ring(rect(170, 0, 180, 10))]),
    (5, "Wedge", "W", [ring([(40, 0), (60, 0), (40, 20)])]),
    (6, "Omega", None, [ring([(100, -30), (120, -30), (120, -10), (100, -10)])]),
]

EXPECTED = [
    (2, 2, "Alpha", 0.0),
    (10, 5, "Alpha", 0.0),
    (5, 5, "Alpha", 111319.0),
    (12.5, 5, "Alpha", 278299.0),
    (13, 5, None, None),
    (-2, 5, "Alpha", 222639.0),
    (5, 70.5, "Gamma", 164723.0),
    (5, 71, None, None),
    (-179.95, 5, None, None),
    (45, 5, "Wedge", 0.0),
    (58, 18, None, None),
    (110, -20, "Omega", 0.0),
]


@pytest.fixture(scope="module")
def index(spark):
    return build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA))


def test_known_cases(spark, index):
    pts = spark.createDataFrame([(float(a), float(b)) for a, b, _, _ in EXPECTED], "lon double, lat double")
    got = {(r.lon, r.lat): r for r in index.nearest(pts).collect()}
    for lon, lat, country, dist in EXPECTED:
        row = got[(float(lon), float(lat))]
        assert row.country == country, (lon, lat)
        if dist is None:
            assert row.distance is None
        else:
            assert abs(row.distance - dist) < 1.0, (lon, lat, row.distance)


def test_one_row_per_input_row_and_unknown_default(spark, index):
    rows = [(float(i % 7), 5.0) for i in range(50)] + [(13.0, 5.0)] * 3 + [(None, 5.0)]
    pts = spark.createDataFrame(rows, "lon double, lat double")
    out = assign_country(pts, index).collect()
    assert len(out) == len(rows)
    unknown = [r for r in out if r.lon == 13.0]
    assert all(r.country == "Unknown" and r.continent is None for r in unknown)


def project(lon, lat):
    lat = np.clip(lat, -LAT_LIMIT_DEG, LAT_LIMIT_DEG)
    return EARTH_RADIUS_M * np.radians(lon), EARTH_RADIUS_M * np.log(np.tan(math.pi / 4 + np.radians(lat) / 2))


def brute_force(lon, lat, shapes, cap=300_000.0):
    px, py = project(np.array([lon]), np.array([lat]))
    px, py = px[0], py[0]
    best = None
    for _, country, continent, rings in shapes:
        crossings, dmin = 0, math.inf
        for r in rings:
            xs, ys = project(np.array([v["lon"] for v in r]), np.array([v["lat"] for v in r]))
            n = len(xs)
            for i in range(n):
                x1, y1, x2, y2 = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
                if x1 == x2 and y1 == y2:
                    continue
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
                dx, dy = x2 - x1, y2 - y1
                t = min(1.0, max(0.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
                dmin = min(dmin, math.hypot(x1 + t * dx - px, y1 + t * dy - py))
        d = 0.0 if crossings % 2 == 1 else dmin
        if d <= cap:
            key = (d, country, continent or "")
            if best is None or key < best:
                best = key
    return best


def test_random_points_match_brute_force(spark, index):
    rng = np.random.default_rng(7)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(-20, 130, 600), rng.uniform(-40, 80, 600))]
    # Odd points: the poles, the antimeridian, exact vertices.
    pts += [(0.0, -90.0), (180.0, 5.0), (-180.0, 5.0), (0.0, 0.0), (40.0, 20.0), (120.0, -10.0)]
    got = {(r.lon, r.lat): r for r in index.nearest(spark.createDataFrame(pts, "lon double, lat double")).collect()}
    for lon, lat in pts:
        want = brute_force(lon, lat, SHAPES)
        row = got[(lon, lat)]
        if want is None:
            assert row.country is None, (lon, lat)
        else:
            assert row.country == want[1], (lon, lat, row, want)
            assert abs(row.distance - want[0]) < 1e-3


def test_small_broadcast_limit_falls_back_to_shuffle_join(spark):
    idx = build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA), max_broadcast_bytes=1)
    assert not idx.broadcast
    pts = spark.createDataFrame([(2.0, 2.0), (13.0, 5.0)], "lon double, lat double")
    got = {r.lon: r.country for r in idx.nearest(pts).collect()}
    assert got == {2.0: "Alpha", 13.0: None}


def test_plan_is_broadcast_hash_join_without_python(spark, index):
    pts = spark.createDataFrame([(2.0, 2.0)], "lon double, lat double")
    plan = index.nearest(pts)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_index_is_reused_while_boundaries_are_unchanged(spark, data_root):
    import os

    from seisflow.operators.geocode import shared_index
    from seisflow.sources import tables

    data_dir = os.path.join(data_root, "sf0.001")
    first = shared_index(tables.boundaries(spark, data_dir))
    assert shared_index(tables.boundaries(spark, data_dir)) is first
    assert shared_index(tables.boundaries(spark, data_dir), cap_m=100_000.0) is not first


def test_hot_cell_is_split_when_the_index_is_not_broadcast(spark):
    """Two thirds of the points lie in one cell; several tasks share them."""
    index = build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA), max_broadcast_bytes=0)
    points = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 170, 2.0) + 0.0D as lon", "2.0D as lat", "repeat(uuid(), 4) as note"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = index.nearest(points)
        rows = joined.collect()
        assert len(rows) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
