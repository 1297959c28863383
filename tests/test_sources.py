"""Raw documents, landings, the boundary dimension and request planning."""

import datetime as dt
import os
from urllib.parse import urlparse

from seisflow.operators.fetch_log import feed_request_params, fetch_window_outcomes
from seisflow.plans import jobs
from seisflow.session import shared_root
from seisflow.sources import tables
from seisflow.sources.documents import failed_documents, land_documents, parse_documents, parse_feed_documents
from seisflow.sources.store import stored_once
from tests.helpers import ts

DOC_SCHEMA = "doc_id long, window_start timestamp, window_end timestamp, fetched_at timestamp, payload string"
W = (ts(2025, 1, 1), ts(2025, 1, 2))

# Made-up feed bodies for the test, including broken ones.
GOOD = (
    '{"type": "FeatureCollection", "features": ['
    '{"type": "Feature", "id": "eq1", "properties": {"mag": 5.4, "time": 1700000000000, "sig": 1, "felt": 3}, '
    '"geometry": {"type": "Point", "coordinates": [-120, 34, 10]}},'
    '{"type": "Feature", "id": "eq2", "properties": {"mag": null, "time": 1700000000001}, "geometry": null}]}'
)
TRUNCATED = '{"type": "FeatureCollection", "features": [{"id": "x"'
NO_FEATURES = '{"type": "FeatureCollection", "metadata": {}}'
EMPTY = '{"features": []}'


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_parse_documents(spark):
    docs = _docs(
        spark,
        [(1, *W, ts(2025, 1, 2, 1), GOOD), (2, *W, ts(2025, 1, 2, 1), TRUNCATED),
         (3, *W, ts(2025, 1, 2, 1), NO_FEATURES), (4, *W, ts(2025, 1, 2, 1), EMPTY)],
    )
    rows = parse_feed_documents(docs).orderBy("feature_index").collect()
    assert [(r.doc_id, r.feature_index, r.feature_id) for r in rows] == [(1, 0, "eq1"), (1, 1, "eq2")]
    assert rows[0].coordinates == [-120.0, 34.0, 10.0] and rows[0].sig == 1
    assert rows[1].coordinates is None and rows[1].sig is None and rows[1].mag is None
    failed = sorted(r.doc_id for r in failed_documents(parse_documents(docs)).collect())
    assert failed == [2, 3]


def test_landing_keeps_latest_fetch_and_rerun_replaces(spark, tmp_path):
    path = str(tmp_path / "landing")
    other = (ts(2025, 1, 2), ts(2025, 1, 3))
    land_documents(
        _docs(spark, [(1, *W, ts(2025, 1, 2, 1), EMPTY), (2, *W, ts(2025, 1, 2, 5), GOOD), (3, *other, ts(2025, 1, 3), EMPTY)]),
        path,
    )
    got = {r.landing_name: (r.doc_id, r.payload) for r in spark.read.parquet(path).collect()}
    assert got["earthquake_20250101-20250102.json"] == (2, GOOD)
    land_documents(_docs(spark, [(9, *W, ts(2025, 1, 4), TRUNCATED)]), path)
    got = {r.landing_name: (r.doc_id, r.payload, r.payload_bytes) for r in spark.read.parquet(path).collect()}
    assert got["earthquake_20250101-20250102.json"] == (9, TRUNCATED, len(TRUNCATED.encode()))
    assert got["earthquake_20250102-20250103.json"][0] == 3


def test_older_document_leaves_the_landing(spark, tmp_path):
    path = str(tmp_path / "landing")
    land_documents(_docs(spark, [(2, *W, ts(2025, 1, 2, 5), GOOD)]), path)
    land_documents(_docs(spark, [(1, *W, ts(2025, 1, 2, 1), EMPTY)]), path)
    assert [(r.doc_id, r.payload) for r in spark.read.parquet(path).collect()] == [(2, GOOD)]


def test_stored_once(spark, tmp_path):
    folder = str(tmp_path / "dim")
    # Left over from a run that was stopped: no _SUCCESS file.
    (tmp_path / "dim" / "0").mkdir(parents=True)
    first = stored_once(spark, folder, lambda p: spark.createDataFrame([(1, "a")], "id long, v string").write.parquet(p))
    again = stored_once(spark, folder, lambda p: spark.createDataFrame([(2, "b")], "id long, v string").write.parquet(p))
    assert first == again
    assert [tuple(r) for r in spark.read.parquet(again).collect()] == [(1, "a")]


def test_second_job_writes_no_stored_input(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stored = os.path.join(urlparse(shared_root(spark)).path, "seisflow", "stored")

    def files():
        return sorted(os.path.join(d, f) for d, _, names in os.walk(stored) for f in names)

    jobs.load_boundaries(spark, data_dir)
    jobs.scan_fact_days(spark, data_dir)
    before = files()
    assert jobs.load_boundaries(spark, data_dir).count() == tables.boundaries(spark, data_dir).count()
    assert jobs.scan_fact_days(spark, data_dir).count() > 0
    assert before and files() == before


def test_request_parameters_and_outcomes(spark):
    runs = spark.createDataFrame(
        [(1, *W, ts(2025, 1, 2, 0, 5), 1, 503, None), (2, *W, ts(2025, 1, 2, 0, 6), 2, 200, 17),
         (3, *W, ts(2025, 1, 2, 0, 7), 1, None, None)],
        "run_id long, window_start timestamp, window_end timestamp, started_at timestamp, "
        "attempt int, http_status int, payload_bytes long",
    )
    p = feed_request_params(runs).first()
    assert (p.starttime, p.endtime, p.format, p.landing_name) == (
        "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", "geojson", "earthquake_20250101-20250102.json"
    )
    o = fetch_window_outcomes(runs).first()
    assert (o.attempts, o.successes, o.succeeded, o.last_status, o.landed_bytes) == (3, 1, True, None, 17)
    assert o.first_success_at == dt.datetime(2025, 1, 2, 0, 6)
