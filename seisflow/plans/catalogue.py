"""Jobs around the event catalogue as a whole: fetching it from the feed,
loading and publishing it, adopting new boundaries, and telling aftershocks
from main shocks.

Each takes a session and the folder holding the input tables, stores its
tables in a new folder under the session's shared checkpoint folder, and
returns the resulting table read back from there.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators import aftershocks, hazard, network_reports
from seisflow.operators.catalogue import current_catalogue
from seisflow.operators.fetch_log import backfill_missing_windows, fetch_windows, uncovered_feed_days
from seisflow.operators.geocode import build_index, shared_index
from seisflow.plans.warehouse import Warehouse
from seisflow.session import configure, new_run_dir
from seisflow.sources import tables
from seisflow.sources.documents import land_documents
from seisflow.sources.shapefile import decode_archives
from seisflow.sources.store import join_path

log = logging.getLogger(__name__)

# Every day of this year is requested again if no successful fetch covered it;
# of earlier days, the ones that the feed holds.
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _report(rows: DataFrame, path: str, what: str) -> None:
    """Write ``rows`` as a report and log how many there are."""
    count = _stored(rows, path).count()
    if count:
        log.warning("%d %s; see %s", count, what, path)


# -- feed -----------------------------------------------------------------


def _fetch_and_land(windows: DataFrame, responses: DataFrame, root: str, landing: str) -> DataFrame:
    """Fetch ``windows``, land the bodies and report the windows that failed."""
    fetched = _stored(fetch_windows(windows, responses), join_path(root, "fetched"))
    landed = fetched.where("succeeded").withColumnRenamed("response_id", "doc_id")
    land_documents(landed, landing)
    failed = fetched.where("not succeeded").select("window_start", "window_end", "requests", "http_status")
    _report(failed, join_path(root, "failed_windows"), "window(s) could not be fetched")
    return fetched


def fetch_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every day that no successful request covered, and land each body
    unchanged. One row per window, failed ones included."""
    configure(spark)
    root = new_run_dir(spark, "fetch_feed_windows")
    runs, responses = tables.fetch_runs(spark, data_dir), tables.feed_responses(spark, data_dir)
    windows = backfill_missing_windows(spark, runs, BACKFILL_FIRST, BACKFILL_LAST).unionByName(
        uncovered_feed_days(responses, runs, before=BACKFILL_FIRST)
    )
    return _fetch_and_land(windows, responses, root, join_path(root, "raw_landing")).drop("response_id")


def load_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new warehouse from the feed: fetch every window it holds, land,
    clean, geocode and store the events, then build both summaries."""
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, "load_catalogue_history"))
    responses = tables.feed_responses(spark, data_dir)
    fetched = _fetch_and_land(responses, responses, wh.root, wh.landing_path)
    docs = fetched.where("succeeded").select(
        F.col("response_id").alias("doc_id"), "window_start", "window_end", "fetched_at", "payload"
    )
    wh.ingest_documents(docs, shared_index(tables.boundaries(spark, data_dir)))
    wh.refresh_daily(None)
    wh.refresh_magnitude()
    return wh.read_facts()


def publish_current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as the feed now states it, in a table of its own: each
    event once, in its latest revision, without withdrawn events."""
    configure(spark)
    current = current_catalogue(
        tables.features(spark, data_dir),
        tables.history(spark, data_dir),
        shared_index(tables.boundaries(spark, data_dir)),
    )
    return _stored(current, join_path(new_run_dir(spark, "publish_current_catalogue"), "catalogue"))


# -- boundaries -----------------------------------------------------------


def _decoded(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Rows of all boundary archives; broken archives are reported."""
    rows = _stored(decode_archives(tables.boundary_archives(spark, data_dir)), join_path(root, "decoded"))
    broken = rows.where("error is not null").select("archive_id", "error")
    _report(broken, join_path(root, "broken_archives"), "boundary archive(s) could not be decoded")
    return rows.where("error is null").drop("error")


def decode_boundary_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every zipped boundary shapefile as a row."""
    configure(spark)
    return _decoded(spark, data_dir, new_run_dir(spark, "decode_boundary_archives"))


def latest_release(decoded: DataFrame, archives: DataFrame) -> DataFrame:
    """Each country's record from the archive released last (ties: larger
    archive id, then later record). One without rings stays without."""
    dated = decoded.join(archives.select("archive_id", "released_on"), "archive_id")
    last = dated.groupBy("shape_id").agg(
        F.max(F.struct("released_on", "archive_id", "record_index")).alias("last")
    ).select("last.archive_id", "last.record_index")
    return decoded.join(last, ["archive_id", "record_index"], "left_semi")


def adopt_boundary_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored event its country again with the boundaries released
    last, and bring both summaries in line. Returns the daily summary."""
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, "adopt_boundary_release"))
    decoded = _decoded(spark, data_dir, wh.root)
    released = latest_release(decoded, tables.boundary_archives(spark, data_dir))
    wh.seed_facts(tables.history(spark, data_dir))
    wh.regeocode(build_index(released))
    wh.refresh_daily(None)
    wh.refresh_magnitude()
    return wh.daily.read()


# -- aftershocks ----------------------------------------------------------


def aftershock_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event with the main shock it follows, if any."""
    configure(spark)
    return aftershocks.aftershock_parents(tables.history(spark, data_dir))


def seismic_hazard_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often main shocks are to be expected around every whole degree, in a
    table of its own. Aftershocks do not count, as they would make one sequence
    look like a lasting danger. An aftershock is smaller than the event it follows,
    so events too small for the map cannot make a larger one an aftershock."""
    configure(spark)
    history = tables.history(spark, data_dir)
    strong = history.where(F.col("magnitude") >= hazard.LEAST_MAIN_SHOCK)
    main = aftershocks.aftershock_parents(strong).where("not is_aftershock")
    found = hazard.hazard_map(main, hazard.days_covered(history))
    return _stored(found, join_path(new_run_dir(spark, "seismic_hazard_map"), "hazard_map"))


def comparable_country_seismicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each country's record becomes complete, and how often strong
    earthquakes are to be expected there."""
    configure(spark)
    return hazard.country_seismicity(tables.history(spark, data_dir))


def merge_network_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue with each physical earthquake once, in a table of
    its own; the fact table stays as it is."""
    root = new_run_dir(configure(spark), "merge_network_reports")
    steps = itertools.count()
    reports = publish_current_catalogue(spark, data_dir)
    merged = network_reports.merged_catalogue(
        reports, lambda rows: _stored(rows, join_path(root, "steps", str(next(steps))))
    )
    return _stored(merged, join_path(root, "merged_catalogue"))


# -- what the jobs return, stated in SQL (DuckDB dialect) -------------------

AFTERSHOCK_PARENTS_SQL = """
WITH e AS (
  SELECT DISTINCT earthquake_id, time, position.lon AS lon, position.lat AS lat, magnitude
  FROM quake_history WHERE NOT isnan(magnitude)
), a AS (
  SELECT *, pow(10, 0.1238 * magnitude + 0.983) AS km,
    86400 * CASE WHEN magnitude >= 6.5 THEN pow(10, 0.032 * magnitude + 2.7389)
                 ELSE pow(10, 0.5409 * magnitude - 0.547) END AS seconds
  FROM e
), pairs AS (
  SELECT b.earthquake_id, b.time, b.lon, b.lat, b.magnitude,
    first(a.earthquake_id ORDER BY a.magnitude DESC, a.time, a.earthquake_id) AS parent_id,
    first(a.time ORDER BY a.magnitude DESC, a.time, a.earthquake_id) AS parent_time
  FROM e b JOIN a ON a.magnitude > b.magnitude AND b.time > a.time
    AND epoch_us(b.time) - epoch_us(a.time) <= a.seconds * 1e6
    AND a.earthquake_id <> b.earthquake_id
    AND 2 * 6371 * asin(least(1, sqrt(
      pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= a.km
  GROUP BY ALL
)
SELECT e.earthquake_id, e.time AT TIME ZONE 'UTC' AS time, e.lon, e.lat, e.magnitude,
  p.parent_id, p.parent_time AT TIME ZONE 'UTC' AS parent_time, p.parent_id IS NOT NULL AS is_aftershock
FROM e LEFT JOIN pairs p ON e.earthquake_id = p.earthquake_id AND e.time = p.time
  AND e.lon IS NOT DISTINCT FROM p.lon AND e.lat IS NOT DISTINCT FROM p.lat AND e.magnitude = p.magnitude
"""

FETCH_FEED_WINDOWS_SQL = """
WITH covered AS (
  SELECT window_start AT TIME ZONE 'UTC' AS s, window_end AT TIME ZONE 'UTC' AS e
  FROM fetch_runs WHERE http_status = 200
), days AS (
  SELECT CAST(range AS TIMESTAMP) AS d FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)
  UNION
  SELECT window_start AT TIME ZONE 'UTC' FROM feed_responses
  WHERE window_start AT TIME ZONE 'UTC' < TIMESTAMP '2024-01-01'
    AND window_start AT TIME ZONE 'UTC' = date_trunc('day', window_start AT TIME ZONE 'UTC')
    AND window_end AT TIME ZONE 'UTC' = window_start AT TIME ZONE 'UTC' + INTERVAL 1 DAY
), wanted AS (
  SELECT d FROM days WHERE NOT EXISTS (SELECT 1 FROM covered WHERE s <= d AND e >= d + INTERVAL 1 DAY)
), answers AS (
  SELECT *, window_start AT TIME ZONE 'UTC' AS ws, window_end AT TIME ZONE 'UTC' AS we,
    row_number() OVER (PARTITION BY window_start, window_end ORDER BY answered_at, response_id) AS n
  FROM feed_responses
), ends AS (
  SELECT ws, we, coalesce(min(n) FILTER (WHERE http_status = 200), max(n)) AS n
  FROM answers WHERE n <= 3 GROUP BY ws, we
)
SELECT d AS window_start, d + INTERVAL 1 DAY AS window_end, CAST(coalesce(ends.n, 0) AS INTEGER) AS requests,
  http_status, coalesce(http_status = 200, false) AS succeeded,
  CASE WHEN http_status = 200 THEN answered_at AT TIME ZONE 'UTC' END AS fetched_at,
  CASE WHEN http_status = 200 THEN
    strftime(d, 'earthquake_%Y%m%d-') || strftime(d + INTERVAL 1 DAY, '%Y%m%d.json') END AS landing_name,
  CASE WHEN http_status = 200 THEN strlen(body) END AS payload_bytes,
  CASE WHEN http_status = 200 THEN body END AS payload
FROM wanted LEFT JOIN ends ON ends.ws = d AND ends.we = d + INTERVAL 1 DAY
LEFT JOIN answers a ON a.ws = ends.ws AND a.we = ends.we AND a.n = ends.n
"""
