"""Feed request planning from the request log: parameters, outcomes, gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.functions.timefmt import iso_zulu_text, landing_name, utc_date

FEED_FORMAT = "geojson"
HTTP_OK = 200
# Requests for one window before it counts as failed.
MAX_REQUESTS = 3


def feed_request_params(runs: DataFrame) -> DataFrame:
    """Request parameters and landing file name per distinct requested window."""
    return (
        runs.select("window_start", "window_end")
        .distinct()
        .select(
            "window_start",
            "window_end",
            iso_zulu_text(F.col("window_start")).alias("starttime"),
            iso_zulu_text(F.col("window_end")).alias("endtime"),
            F.lit(FEED_FORMAT).alias("format"),
            landing_name(F.col("window_start"), F.col("window_end")).alias("landing_name"),
        )
    )


def fetch_window_outcomes(runs: DataFrame) -> DataFrame:
    """Per requested window: attempts, successes, the latest request's status
    (ties: larger run id) and the first success's time and size."""
    ok = F.col("http_status") == HTTP_OK
    return (
        runs.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(ok).alias("successes"),
            F.max(F.struct("started_at", "run_id", "http_status")).alias("last"),
            F.min(F.when(ok, F.struct("started_at", "run_id", "payload_bytes"))).alias("first_ok"),
        )
        .select(
            "window_start",
            "window_end",
            "attempts",
            "successes",
            (F.col("successes") > 0).alias("succeeded"),
            F.col("last.http_status").alias("last_status"),
            F.col("first_ok.started_at").alias("first_success_at"),
            F.col("first_ok.payload_bytes").alias("landed_bytes"),
        )
    )


def covered_days(runs: DataFrame) -> DataFrame:
    """UTC days each successful request covered whole, one row per day.

    A day is covered when one window starts at or before its 00:00 and ends at
    or after the next 00:00. Each window is expanded into the days it covers,
    so no range join is needed."""
    ws, we = F.col("window_start"), F.col("window_end")
    first_day = F.when(ws == F.date_trunc("DAY", ws), utc_date(ws)).otherwise(F.date_add(utc_date(ws), 1))
    last_day = F.date_sub(utc_date(we), 1)
    return (
        runs.where(F.col("http_status") == HTTP_OK)
        .select(first_day.alias("d0"), last_day.alias("d1"))
        .where(F.col("d0") <= F.col("d1"))
        .distinct()
        .select(F.explode(F.sequence("d0", "d1")).alias("day"))
        .distinct()
    )


def backfill_missing_windows(
    spark: SparkSession, runs: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Daily windows to request again: each day from ``first_day`` to
    ``last_day`` that no successful request covered whole."""
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    missing = calendar.join(covered_days(runs), "day", "left_anti")
    start = F.to_timestamp(F.col("day"))
    return missing.select(
        "day",
        start.alias("window_start"),
        F.to_timestamp(F.date_add("day", 1)).alias("window_end"),
    )


def uncovered_feed_days(responses: DataFrame, runs: DataFrame, before: dt.date) -> DataFrame:
    """Daily windows the feed holds before a day, without those that a
    successful request covered whole."""
    day = utc_date(F.col("window_start"))
    whole_day = (F.col("window_start") == F.to_timestamp(day)) & (
        F.col("window_end") == F.to_timestamp(F.date_add(day, 1))
    )
    days = responses.where(whole_day & (day < F.lit(before))).select(
        day.alias("day"), "window_start", "window_end"
    ).distinct()
    return days.join(covered_days(runs), "day", "left_anti")


def fetch_windows(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Request each window until the feed answers with success, three times at
    most, and keep the body exactly as it came.

    ``responses`` holds what the feed answers, one row per request, in the
    order of ``answered_at``. Bodies are fetched for successful requests only,
    so they take no part in the ordering."""
    bounds = ["window_start", "window_end"]
    order = Window.partitionBy(*bounds).orderBy("answered_at", "response_id")
    tried = (
        responses.select(*bounds, "answered_at", "response_id", "http_status")
        .withColumn("request", F.row_number().over(order))
        .where(F.col("request") <= MAX_REQUESTS)
    )
    answer = F.struct("request", "http_status", "response_id")
    outcomes = tried.groupBy(*bounds).agg(
        F.coalesce(F.min(F.when(F.col("http_status") == HTTP_OK, answer)), F.max(answer)).alias("last")
    )
    ended = windows.select(*bounds).distinct().join(outcomes, bounds, "left").select(
        *bounds,
        F.coalesce(F.col("last.request"), F.lit(0)).cast("int").alias("requests"),
        F.col("last.http_status").alias("http_status"),
        F.coalesce(F.col("last.http_status") == HTTP_OK, F.lit(False)).alias("succeeded"),
        F.col("last.response_id").alias("last_id"),
    )
    bodies = responses.where(F.col("http_status") == HTTP_OK).select("response_id", "answered_at", "body")
    found = ended.join(bodies, F.col("succeeded") & (F.col("last_id") == F.col("response_id")), "left")
    return found.select(
        *bounds,
        "requests",
        "http_status",
        "succeeded",
        F.col("answered_at").alias("fetched_at"),
        F.when(F.col("succeeded"), landing_name(F.col("window_start"), F.col("window_end"))).alias("landing_name"),
        F.octet_length("body").cast("long").alias("payload_bytes"),
        F.col("body").alias("payload"),
        "response_id",
    )
