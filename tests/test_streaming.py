"""Streams merge whole landings, end equal to the batch jobs, go on from their
checkpoint, and change nothing when a micro-batch is replayed."""

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from seisflow.operators.geocode import build_index
from seisflow.operators.summaries import magnitude_summary
from seisflow.plans import jobs, reports
from seisflow.plans.warehouse import Warehouse
from seisflow.session import configure, new_run_dir
from seisflow.sources import tables
from seisflow.sources.store import join_path
from seisflow.streaming.fetch_monitor import monitor_fetches, read_request_log
from seisflow.streaming.ingest import (
    complete_landings,
    ingest_documents_stream,
    ingest_features_stream,
    land_features,
    read_completed_landings,
    read_landed_documents,
)
from tests.helpers import feature, features_df, millis, ts
from tests.test_geocode import BOUNDARY_SCHEMA, SHAPES

CUTOFF = "timestamp'2024-07-01'"


def _rows(df):
    return sorted(tuple(r) for r in df.select("earthquake_id", "time", "magnitude", "country").collect())


def _summary(df):
    return sorted(
        (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr
    )


def _run(spark, wh, folder, index, files=256):
    landings = read_completed_landings(spark, folder, files)
    ingest_features_stream(landings, folder, wh, index, join_path(wh.root, "checkpoint")).awaitTermination()


def _forget_last_commit(wh):
    """As if the stream had stopped before it noted its last micro-batch."""
    commits = urlparse(join_path(wh.root, "checkpoint", "commits")).path
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _seeded(spark, data_dir, job):
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, job))
    wh.seed_facts(tables.history(spark, data_dir))
    wh.refresh_daily(None)
    return wh, build_index(tables.boundaries(spark, data_dir))


def test_landing_spread_over_files_and_triggers_fails_whole(spark):
    configure(spark)
    index = build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA))
    wh = Warehouse(spark, new_run_dir(spark, "split_landing"))
    folder = join_path(wh.root, "incoming")
    at = millis(ts(2024, 1, 1, 5))
    good = features_df(spark, [feature("e1", [2.0, 2.0, 1.0], 3.0, at)])
    bad = features_df(spark, [feature("e2", [2.0, 2.0, 1.0], 3.0, at, sig=None)])
    other = features_df(
        spark, [feature("e3", [2.0, 2.0, 1.0], 3.0, at, window=(ts(2024, 1, 2), ts(2024, 1, 3)))]
    )
    land_features(good, folder)
    land_features(other, folder)
    complete_landings(other, folder)
    _run(spark, wh, folder, index, files=1)
    land_features(bad, folder)
    complete_landings(good.unionByName(bad), folder)
    _run(spark, wh, folder, index, files=1)
    assert [r[0] for r in _rows(wh.read_facts())] == ["e3"]


def test_feature_stream_restart_and_replay(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    wh, index = _seeded(spark, sf, "stream_restart")
    folder = join_path(wh.root, "incoming")
    feats = tables.features(spark, sf)
    for part in (feats.where(f"fetched_at < {CUTOFF}"), feats.where(f"fetched_at >= {CUTOFF}")):
        land_features(part, folder)
        complete_landings(part, folder)
        _run(spark, wh, folder, index)
    batch = _rows(jobs.ingest_feed_windows(spark, sf))
    assert _rows(wh.read_facts()) == batch
    _forget_last_commit(wh)
    _run(spark, wh, folder, index)
    assert _rows(wh.read_facts()) == batch
    assert _summary(wh.daily.read()) == _summary(jobs.incremental_daily_summary(spark, sf))
    assert _summary(wh.magnitude.read()) == _summary(magnitude_summary(wh.read_facts()))


def test_document_stream_restart_and_replay(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    wh, index = _seeded(spark, sf, "document_stream_restart")
    docs = tables.documents(spark, sf)
    folder = join_path(wh.root, "incoming")

    def run():
        stream = read_landed_documents(spark, folder)
        ingest_documents_stream(stream, wh, index, join_path(wh.root, "checkpoint")).awaitTermination()

    first = F.to_date(F.lit(docs.agg(F.min("fetched_at")).first()[0]))
    for part in (docs.where(F.to_date("fetched_at") == first), docs.where(F.to_date("fetched_at") != first)):
        part.write.mode("append").parquet(folder)
        run()
    _forget_last_commit(wh)
    run()
    assert _rows(wh.read_facts()) == _rows(jobs.ingest_raw_documents(spark, sf))
    landed = spark.read.parquet(wh.landing_path).select("landing_name", "doc_id", "payload")
    assert sorted(landed.collect()) == sorted(
        jobs.land_raw_documents(spark, sf).select("landing_name", "doc_id", "payload").collect()
    )


def test_fetch_monitor_resumes_from_checkpoint(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    configure(spark)
    root = new_run_dir(spark, "monitor_restart")
    runs = tables.fetch_runs(spark, sf)
    folder, table = join_path(root, "incoming"), join_path(root, "outcomes")
    for part in (runs.where(f"started_at < {CUTOFF}"), runs.where(f"started_at >= {CUTOFF}")):
        part.write.mode("append").parquet(folder)
        stream = read_request_log(spark, folder, files_per_batch=2)
        monitor_fetches(stream, table, join_path(root, "checkpoint")).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert streamed == sorted(tuple(r) for r in reports.fetch_window_outcomes(spark, sf).collect())
