"""Streaming ingest with Structured Streaming.

Raw FeatureCollection documents land in a folder as they are fetched, and a
file-source stream picks them up oldest first. Flattened features of one fetch
can be spread over many files, and a landing with a single bad row must merge
nothing. So the feature stream does not read those files as they appear: it
reads the list of completed landings, and each micro-batch then reads its
landings whole, however many files hold them.

``foreachBatch`` runs the batch ingest on each micro-batch and brings the
summaries up to date for the days it touched. There is no watermark: the fact
table itself is the de-duplication state, so late rows are merged whenever
they arrive and only update their own day. Micro-batches are delivered at
least once; a replayed batch re-stages the same rows, inserts nothing new (its
keys are stored) and recomputes the same days, so a restart from the
checkpoint gives the same tables.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seisflow import schemas
from seisflow.operators.clean import with_landing
from seisflow.operators.geocode import BoundaryIndex
from seisflow.plans.warehouse import FEATURE_LANDING, Warehouse
from seisflow.sources.documents import land_documents
from seisflow.sources.store import join_path

# Landed feature files are partitioned by the UTC date they were fetched.
LANDED_FEATURES = T.StructType(
    schemas.FEATURES.fields + [T.StructField("fetch_date", T.DateType())]
)
COMPLETED_LANDINGS = T.StructType([LANDED_FEATURES[c] for c in FEATURE_LANDING])


def land_features(features: DataFrame, folder: str) -> None:
    """Add feature files to ``folder``. They are ingested once
    :func:`complete_landings` lists their landing."""
    with_landing(features).repartitionByRange(
        "fetch_date", F.xxhash64("feature_id", "window_start")
    ).write.mode("append").partitionBy("fetch_date").parquet(join_path(folder, "features"))


def complete_landings(features: DataFrame, folder: str) -> None:
    """List the landings of ``features`` as complete: all their files are there."""
    with_landing(features).select(*FEATURE_LANDING).distinct().write.mode("append").parquet(
        join_path(folder, "completed")
    )


def read_completed_landings(spark: SparkSession, folder: str, files_per_batch: int = 256) -> DataFrame:
    """The list of completed landings in ``folder``, as a stream, oldest first.
    Each landing is one row, so no limit on files can split it."""
    return (
        spark.readStream.schema(COMPLETED_LANDINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(join_path(folder, "completed"))
    )


def read_landed_documents(spark: SparkSession, folder: str, files_per_batch: int = 64) -> DataFrame:
    """Raw feed documents landing in ``folder``, as a stream, oldest first."""
    return (
        spark.readStream.schema(schemas.DOCUMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run_tag(checkpoint: str, batch_id: int) -> str:
    """Tag of a micro-batch: the same when it is replayed, another for every stream."""
    return f"stream-{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def _refresh(warehouse: Warehouse, touched_days, summaries: bool) -> None:
    if summaries:
        warehouse.refresh_daily(touched_days)
        warehouse.refresh_magnitude(daily_is_current=True)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_features_stream(
    landings: DataFrame,
    folder: str,
    warehouse: Warehouse,
    index: BoundaryIndex,
    checkpoint: str,
    summaries: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge the features in ``folder`` into the warehouse, landing by landing,
    as :func:`read_completed_landings` lists them."""
    features = join_path(folder, "features")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        completed = batch.distinct()
        days = [r["fetch_date"] for r in completed.select("fetch_date").distinct().collect()]
        files = batch.sparkSession.read.schema(LANDED_FEATURES).parquet(features)
        rows = files.where(F.col("fetch_date").isin(days)).join(completed, FEATURE_LANDING, "left_semi")
        tag = _run_tag(checkpoint, batch_id)
        report = warehouse.ingest(rows.select(*schemas.FEATURES.names), index, FEATURE_LANDING, tag)
        _refresh(warehouse, report.touched_days, summaries)

    return _start(landings.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def ingest_documents_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    index: BoundaryIndex,
    checkpoint: str,
    summaries: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Land each micro-batch of raw documents unchanged, report the ones that
    do not parse, and merge the features of the rest."""

    def per_batch(docs: DataFrame, batch_id: int) -> None:
        land_documents(docs, warehouse.landing_path)
        report = warehouse.ingest_documents(docs, index, _run_tag(checkpoint, batch_id))
        _refresh(warehouse, report.touched_days, summaries)

    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)
