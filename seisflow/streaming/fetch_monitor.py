"""Streaming monitor of feed requests, to know which windows to retry.

Request log entries stream in; a stateful streaming aggregation keeps one row
per requested window (attempts, successes, the latest status and the first
success). The state is one small row per window and lives in the checkpoint,
so a restart resumes where it stopped. Each trigger rewrites the outcome
table with the complete, current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seisflow import schemas
from seisflow.operators.fetch_log import HTTP_OK


def read_request_log(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Request log files landing in ``folder``, as a stream, oldest first."""
    return (
        spark.readStream.schema(schemas.FETCH_RUNS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def window_outcome_state(runs: DataFrame) -> DataFrame:
    """The running per-window aggregate; every part merges across batches."""
    ok = F.col("http_status") == HTTP_OK
    return runs.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("successes"),
        F.max(F.struct("started_at", "run_id", "http_status")).alias("last"),
        F.min(F.when(ok, F.struct("started_at", "run_id", "payload_bytes"))).alias("first_ok"),
    )


def outcome_columns(state: DataFrame) -> DataFrame:
    return state.select(
        "window_start",
        "window_end",
        "attempts",
        "successes",
        (F.col("successes") > 0).alias("succeeded"),
        F.col("last.http_status").alias("last_status"),
        F.col("first_ok.started_at").alias("first_success_at"),
        F.col("first_ok.payload_bytes").alias("landed_bytes"),
    )


def monitor_fetches(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the outcome table at ``table_path`` current as requests stream in."""

    def per_batch(result: DataFrame, batch_id: int) -> None:
        outcome_columns(result).write.mode("overwrite").parquet(table_path)

    writer = (
        window_outcome_state(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
