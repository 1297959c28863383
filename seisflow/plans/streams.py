"""Stored feed tables replayed through the streaming jobs.

A stream reads what lands in a folder. To load what was fetched before the
stream existed, or to repeat a period with new rules, a stored table lands in a
few parts in its order of arrival. The stream runs after each part, goes on from
its checkpoint and ends with the tables that the batch jobs give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.geocode import shared_index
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

PARTS = 3
# More files than a part can have: each part is one micro-batch, so that parts
# are merged in order of arrival.
ALL_FILES = 1_000_000


def arrive(rows: DataFrame, arrival: str, land: Callable[[DataFrame], None], run: Callable[[], None]) -> None:
    """Land ``rows`` in parts of whole arrival days, oldest first; run the
    stream after each."""
    day = F.to_date(arrival)
    days = sorted(r["d"] for r in rows.select(day.alias("d")).distinct().collect())
    size = max(1, -(-len(days) // PARTS))
    for start in range(0, len(days), size):
        part = days[start : start + size]
        land(rows.where(day.between(F.lit(part[0]), F.lit(part[-1]))))
        run()


def _seeded(spark: SparkSession, sf_dir: str, job: str) -> Warehouse:
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, job))
    wh.seed_facts(tables.history(spark, sf_dir))
    wh.refresh_daily(None)
    return wh


def _feature_stream_warehouse(spark: SparkSession, sf_dir: str, job: str) -> Warehouse:
    wh = _seeded(spark, sf_dir, job)
    index = shared_index(tables.boundaries(spark, sf_dir))
    folder, checkpoint = join_path(wh.root, "incoming"), join_path(wh.root, "checkpoint")

    def land(rows: DataFrame) -> None:
        land_features(rows, folder)
        complete_landings(rows, folder)

    def run() -> None:
        landings = read_completed_landings(spark, folder, ALL_FILES)
        ingest_features_stream(landings, folder, wh, index, checkpoint).awaitTermination()

    arrive(tables.features(spark, sf_dir), "fetched_at", land, run)
    return wh


def stream_ingest_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _feature_stream_warehouse(spark, sf_dir, "stream_ingest_features").read_facts()


def stream_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _feature_stream_warehouse(spark, sf_dir, "stream_daily_summary").daily.read()


def stream_magnitude_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _feature_stream_warehouse(spark, sf_dir, "stream_magnitude_summary").magnitude.read()


def stream_raw_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = _seeded(spark, sf_dir, "stream_raw_documents")
    index = shared_index(tables.boundaries(spark, sf_dir))
    folder, checkpoint = join_path(wh.root, "incoming"), join_path(wh.root, "checkpoint")

    def run() -> None:
        docs = read_landed_documents(spark, folder, ALL_FILES)
        ingest_documents_stream(docs, wh, index, checkpoint).awaitTermination()

    arrive(tables.documents(spark, sf_dir), "fetched_at", lambda rows: rows.write.mode("append").parquet(folder), run)
    return wh.read_facts()


def stream_fetch_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    root = new_run_dir(spark, "stream_fetch_monitor")
    folder, table = join_path(root, "incoming"), join_path(root, "fetch_outcomes")

    def run() -> None:
        monitor_fetches(read_request_log(spark, folder), table, join_path(root, "checkpoint")).awaitTermination()

    arrive(tables.fetch_runs(spark, sf_dir), "started_at", lambda rows: rows.write.mode("append").parquet(folder), run)
    return spark.read.parquet(table)


# What the streams must end with equals the batch jobs' results.
STREAM_INGEST_FEATURES_SQL = jobs.INGEST_FEED_WINDOWS_SQL
STREAM_DAILY_SUMMARY_SQL = jobs.INCREMENTAL_DAILY_SUMMARY_SQL
STREAM_MAGNITUDE_SUMMARY_SQL = jobs.MAGNITUDE_SUMMARY_AFTER_INGEST_SQL
STREAM_RAW_DOCUMENTS_SQL = jobs.INGEST_RAW_DOCUMENTS_SQL
STREAM_FETCH_MONITOR_SQL = reports.FETCH_WINDOW_OUTCOMES_SQL
