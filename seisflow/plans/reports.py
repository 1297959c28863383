"""Read-only jobs: each takes a session and the folder holding the input
tables, and returns a DataFrame. None of them writes anything.

Reports over the stored fact table (``quake_history``), over the raw feed
(``quake_features``), over the request log (``fetch_runs``), and the
dashboard datasets built from the summaries.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.functions.geo import mercator_x, mercator_y, point_wkt
from seisflow.functions.timefmt import event_time, iso_offset_text, utc_day
from seisflow.operators import clean, dashboard, feed_reports, fetch_log, history_reports
from seisflow.operators.summaries import daily_summary, magnitude_summary
from seisflow.session import configure, new_run_dir
from seisflow.sources import tables
from seisflow.sources.documents import failed_documents, feature_rows, parse_documents, unparseable_documents
from seisflow.sources.store import MagnitudeSummaryTable, join_path

log = logging.getLogger(__name__)

# -- stored fact table ----------------------------------------------------


def alert_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per continent and alert level."""
    configure(spark)
    return history_reports.alert_level_counts(tables.history(spark, data_dir))


def approx_distinct_events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stored event ids per country (HyperLogLog++)."""
    configure(spark)
    return history_reports.approx_distinct_events_by_country(tables.history(spark, data_dir))


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate magnitude median, p90 and p99 per continent."""
    configure(spark)
    return history_reports.approx_magnitude_quantiles(tables.history(spark, data_dir))


def country_continent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and country pairs stored under more than one continent."""
    configure(spark)
    return history_reports.country_continent_conflicts(tables.history(spark, data_dir))


def duplicate_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keys stored more than once."""
    configure(spark)
    return history_reports.duplicate_stored_keys(tables.history(spark, data_dir))


def event_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and strongest magnitude per one-degree cell (map heat layer)."""
    configure(spark)
    return history_reports.event_density_grid(tables.history(spark, data_dir))


def event_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event locations with magnitude and time for the map."""
    configure(spark)
    return history_reports.event_map_points(tables.history(spark, data_dir))


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day data quality of the stored fact table."""
    configure(spark)
    return history_reports.fact_quality_report(tables.history(spark, data_dir))


def magnitude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class of each distinct stored magnitude of 3 or more."""
    configure(spark)
    return history_reports.magnitude_categories(tables.history(spark, data_dir))


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored magnitudes in half-unit bins."""
    configure(spark)
    return history_reports.magnitude_histogram(tables.history(spark, data_dir))


def most_severe_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the strongest stored events."""
    configure(spark)
    return history_reports.most_severe_countries(tables.history(spark, data_dir))


def top_significant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most significant stored events per continent."""
    configure(spark)
    return history_reports.top_significant_events(tables.history(spark, data_dir))


def unknown_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of stored events that matched no country."""
    configure(spark)
    return history_reports.unknown_share_by_day(tables.history(spark, data_dir))


def country_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and mean magnitude, depth and significance per country,
    continent and UTC day, over the stored fact table."""
    configure(spark)
    return daily_summary(tables.history(spark, data_dir))


def magnitude_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored magnitude summary: events of magnitude 3 or more
    per country, continent and size class."""
    configure(spark)
    table = MagnitudeSummaryTable(spark, join_path(new_run_dir(spark, "magnitude_summary"), "table"))
    table.write(magnitude_summary(tables.history(spark, data_dir)))
    return table.read()


def continent_magnitude_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean magnitude per continent and day, from the daily summary."""
    configure(spark)
    return dashboard.continent_magnitude_series(daily_summary(tables.history(spark, data_dir)))


def country_avg_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean magnitude per country, from the daily summary."""
    configure(spark)
    return dashboard.country_avg_magnitude(daily_summary(tables.history(spark, data_dir)))


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart shares by size class, country and continent."""
    configure(spark)
    return dashboard.event_distribution(magnitude_summary(tables.history(spark, data_dir)))


# -- raw feed -------------------------------------------------------------


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row as typed event columns; nothing dropped."""
    configure(spark)
    return clean.flatten_features(tables.features(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean feed rows every later job uses."""
    configure(spark)
    return clean.drop_incomplete(tables.features(spark, data_dir))


def rejected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed rows that cleaning removes to a quarantine table, each
    with its reason."""
    configure(spark)
    rows = clean.rejected_features(tables.features(spark, data_dir))
    path = join_path(new_run_dir(spark, "rejected_features"), "quarantine")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each landing of clean rows as a whole."""
    configure(spark)
    return clean.validate_landings(clean.drop_incomplete(tables.features(spark, data_dir)))


def event_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed time as a UTC timestamp, ISO text and UTC day."""
    configure(spark)
    ms = tables.features(spark, data_dir).select(F.col("properties.time").alias("time_ms"))
    distinct = ms.where(F.col("time_ms").isNotNull()).distinct()
    ts = event_time(F.col("time_ms"))
    return distinct.select(
        "time_ms",
        ts.alias("time"),
        iso_offset_text(ts).alias("time_text"),
        utc_day(ts).alias("day_ts"),
    )


def _clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete(tables.features(spark, data_dir)).select("lon", "lat").distinct()


def point_wkt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """WKT text of each distinct clean event position."""
    configure(spark)
    return _clean_points(spark, data_dir).select(
        "lon", "lat", point_wkt(F.col("lon"), F.col("lat")).alias("wkt")
    )


def web_mercator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct clean event position in Web Mercator metres."""
    configure(spark)
    return _clean_points(spark, data_dir).select(
        "lon", "lat", mercator_x(F.col("lon")).alias("x"), mercator_y(F.col("lat")).alias("y")
    )


def web_mercator_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary vertex in Web Mercator metres, with its ring position."""
    configure(spark)
    rings = tables.boundaries(spark, data_dir).select(
        "shape_id", F.posexplode("rings").alias("ring_index", "ring")
    )
    verts = rings.select(
        "shape_id", "ring_index", F.posexplode("ring").alias("vertex_index", "v")
    )
    return verts.select(
        "shape_id",
        F.col("ring_index").cast("int").alias("ring_index"),
        F.col("vertex_index").cast("int").alias("vertex_index"),
        F.col("v.lon").alias("lon"),
        F.col("v.lat").alias("lat"),
        mercator_x(F.col("v.lon")).alias("x"),
        mercator_y(F.col("v.lat")).alias("y"),
    )


def network_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct events per network and UTC day."""
    configure(spark)
    return feed_reports.network_daily_counts(tables.features(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per network and event type (earthquake, blast, ...)."""
    configure(spark)
    return feed_reports.event_type_counts(tables.features(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, clean rows fetched a day or more after their window."""
    configure(spark)
    return feed_reports.late_arrivals(tables.features(spark, data_dir))


def window_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each fetch window."""
    configure(spark)
    return feed_reports.window_feature_counts(tables.features(spark, data_dir))


def feature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events the feed revised, first and latest version."""
    configure(spark)
    return feed_reports.feature_revisions(tables.features(spark, data_dir))


def repeated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed ids returned more than once."""
    configure(spark)
    return feed_reports.repeated_features(tables.features(spark, data_dir))


def stale_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events whose magnitude the feed has since revised."""
    configure(spark)
    return feed_reports.stale_stored_events(
        tables.history(spark, data_dir), tables.features(spark, data_dir)
    )


def parse_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature of each raw feed document that parses; the others
    are stored and their number is logged. Each document is parsed once."""
    configure(spark)
    root = new_run_dir(spark, "parse_feed_documents")
    parsed = parse_documents(tables.documents(spark, data_dir))
    parsed.write.parquet(join_path(root, "parsed"))
    parsed = spark.read.schema(parsed.schema).parquet(join_path(root, "parsed"))
    failed, path = failed_documents(parsed), join_path(root, "failed_documents")
    failed.write.parquet(path)
    if count := spark.read.schema(failed.schema).parquet(path).count():
        log.warning("%d document(s) do not parse; see %s", count, path)
    return feature_rows(parsed)


def failed_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed documents that do not parse, with the reason, for re-fetching."""
    configure(spark)
    return unparseable_documents(tables.documents(spark, data_dir))


def reject_reasons_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed rows per fetch window and reason."""
    configure(spark)
    return feed_reports.reject_reasons_by_window(tables.features(spark, data_dir))


# -- request log ----------------------------------------------------------


def feed_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request parameters and landing name of each requested window."""
    configure(spark)
    return fetch_log.feed_request_params(tables.fetch_runs(spark, data_dir))


def fetch_window_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts and outcome per requested window."""
    configure(spark)
    return fetch_log.fetch_window_outcomes(tables.fetch_runs(spark, data_dir))


# The calendar the backfill report checks.
BACKFILL_FIRST_DAY = dt.date(2024, 1, 1)
BACKFILL_LAST_DAY = dt.date(2024, 12, 31)


def backfill_missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2024 no successful fetch covered, as daily windows to request."""
    configure(spark)
    return fetch_log.backfill_missing_windows(
        spark, tables.fetch_runs(spark, data_dir), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY
    )


# -- what the reports return, stated in SQL (DuckDB dialect) ---------------
# Each statement reads the input tables under their own names and is used by
# the test suite to check the Spark job against an independent engine.

_UTC_DAY = "date_trunc('day', time AT TIME ZONE 'UTC')"
_UTC_DATE = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
_MAGNITUDE_CLASS = """CASE WHEN magnitude < 4 THEN 'Minor' WHEN magnitude < 5 THEN 'Light'
     WHEN magnitude < 6 THEN 'Moderate' WHEN magnitude < 7 THEN 'Strong'
     WHEN magnitude < 8 THEN 'Major' ELSE 'Great' END"""

ALERT_LEVEL_COUNTS_SQL = """
SELECT continent, alert, count(*) AS events FROM quake_history GROUP BY continent, alert
"""

COUNTRY_DAILY_SUMMARY_SQL = f"""
SELECT country, continent, {_UTC_DAY} AS day_ts, count(*) AS earthquakes_count,
       avg(magnitude) AS avg_magnitude, avg(depth) AS avg_depth,
       avg(significance) AS avg_significance
FROM quake_history WHERE country IS NOT NULL
GROUP BY country, continent, day_ts
"""

MAGNITUDE_SUMMARY_SQL = f"""
SELECT country, continent, {_MAGNITUDE_CLASS} AS magnitude_category, count(*) AS earthquake_count
FROM quake_history
WHERE country IS NOT NULL AND magnitude >= 3 AND NOT isnan(magnitude)
GROUP BY country, continent, magnitude_category
"""

MAGNITUDE_CATEGORY_SQL = f"""
SELECT DISTINCT magnitude, {_MAGNITUDE_CLASS} AS magnitude_category
FROM quake_history WHERE magnitude >= 3 AND NOT isnan(magnitude)
"""

MAGNITUDE_HISTOGRAM_SQL = """
SELECT floor(magnitude / 0.5) * 0.5 AS bin_start, count(*) AS events
FROM quake_history WHERE NOT isnan(magnitude) GROUP BY bin_start
"""

EVENT_DENSITY_GRID_SQL = """
SELECT CAST(floor(position.lon) AS INTEGER) AS cell_lon, CAST(floor(position.lat) AS INTEGER) AS cell_lat,
       count(*) AS events, max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude
FROM quake_history GROUP BY cell_lon, cell_lat
"""

EVENT_MAP_POINTS_SQL = """
SELECT earthquake_id, position.lon AS lon, position.lat AS lat, magnitude, time, country
FROM (SELECT DISTINCT * FROM quake_history)
"""

_WHOLE_ROW = "(earthquake_id, position, depth, magnitude, time, alert, significance, country, continent)"

DUPLICATE_STORED_KEYS_SQL = f"""
SELECT earthquake_id, time, count(*) AS rows, count(DISTINCT {_WHOLE_ROW}) AS distinct_rows
FROM quake_history GROUP BY earthquake_id, time HAVING count(*) > 1
"""

FACT_QUALITY_REPORT_SQL = f"""
SELECT {_UTC_DATE} AS day, count(*) AS rows,
       count(*) - count(DISTINCT {_WHOLE_ROW}) AS repeated_rows,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE country = 'Unknown') AS unknown_country,
       count(*) FILTER (WHERE continent IS NULL) AS null_continent,
       count(*) FILTER (WHERE depth < 0) AS negative_depth,
       count(*) FILTER (WHERE isnan(magnitude)) AS nan_magnitude
FROM quake_history GROUP BY day
"""

UNKNOWN_SHARE_BY_DAY_SQL = f"""
SELECT {_UTC_DATE} AS day, count(*) AS events,
       count(*) FILTER (WHERE country = 'Unknown') AS unknown_events,
       CAST(count(*) FILTER (WHERE country = 'Unknown') AS DOUBLE) / count(*) AS share
FROM quake_history WHERE country IS NOT NULL GROUP BY day
"""

MOST_SEVERE_COUNTRIES_SQL = """
WITH per_country AS (
  SELECT country, max(magnitude) AS max_magnitude, count(*) AS events
  FROM quake_history WHERE country IS NOT NULL AND NOT isnan(magnitude) GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY max_magnitude DESC, events DESC, country) AS INTEGER) AS rank,
       country, max_magnitude, events
FROM per_country QUALIFY rank <= 10
"""

TOP_SIGNIFICANT_EVENTS_SQL = """
SELECT continent,
       CAST(row_number() OVER (PARTITION BY continent
            ORDER BY significance DESC, magnitude DESC, earthquake_id, time) AS INTEGER) AS rank,
       earthquake_id, time, significance, magnitude, country
FROM (SELECT DISTINCT * FROM quake_history) QUALIFY rank <= 5
"""

COUNTRY_CONTINENT_CONFLICTS_SQL = f"""
SELECT {_UTC_DAY} AS day_ts, country,
       CAST(count(DISTINCT continent) + max(CASE WHEN continent IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS continents
FROM quake_history WHERE country IS NOT NULL GROUP BY day_ts, country HAVING continents > 1
"""

CONTINENT_MAGNITUDE_SERIES_SQL = f"""
WITH daily AS ({COUNTRY_DAILY_SUMMARY_SQL})
SELECT continent, day_ts, CAST(sum(earthquakes_count) AS BIGINT) AS earthquakes_count,
       sum(avg_magnitude * earthquakes_count) / sum(earthquakes_count) AS avg_magnitude
FROM daily GROUP BY continent, day_ts
"""

COUNTRY_AVG_MAGNITUDE_SQL = f"""
WITH daily AS ({COUNTRY_DAILY_SUMMARY_SQL})
SELECT country, CAST(sum(earthquakes_count) AS BIGINT) AS earthquakes_count,
       sum(avg_magnitude * earthquakes_count) / sum(earthquakes_count) AS avg_magnitude
FROM daily GROUP BY country
"""

EVENT_DISTRIBUTION_SQL = f"""
WITH m AS ({MAGNITUDE_SUMMARY_SQL}),
g AS (
  SELECT 'magnitude_category' AS dimension, magnitude_category AS label, sum(earthquake_count) AS events FROM m GROUP BY 2
  UNION ALL SELECT 'country', country, sum(earthquake_count) FROM m GROUP BY 2
  UNION ALL SELECT 'continent', continent, sum(earthquake_count) FROM m GROUP BY 2)
SELECT dimension, label, CAST(events AS BIGINT) AS events,
       CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY dimension) AS share
FROM g
"""

_FLAT_FEATURES = """
SELECT feature_id AS earthquake_id,
       geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat, geometry.coordinates[3] AS depth,
       properties.mag AS magnitude, epoch_ms(properties.time) AS time,
       properties.alert AS alert, properties.sig AS significance,
       window_start, window_end, fetched_at,
       CAST(len(geometry.coordinates) AS INTEGER) AS coordinate_count,
       properties, geometry, feature_id
FROM quake_features
"""

_REASON = """CASE
  WHEN geometry.coordinates IS NULL THEN 'missing geometry'
  WHEN len(geometry.coordinates) <> 3 THEN 'wrong coordinate count'
  WHEN earthquake_id IS NULL OR time IS NULL OR lon IS NULL OR lat IS NULL OR depth IS NULL
       OR magnitude IS NULL THEN 'null required value'
  WHEN isnan(lon) OR isnan(lat) OR isnan(depth) OR isnan(magnitude) THEN 'NaN value'
END"""

_CLASSIFIED = f"SELECT *, {_REASON} AS reject_reason FROM ({_FLAT_FEATURES})"
_CLEAN = f"SELECT * FROM ({_CLASSIFIED}) WHERE reject_reason IS NULL"

FLATTEN_FEATURES_SQL = f"""
SELECT earthquake_id, lon, lat, depth, magnitude, time, alert, significance,
       window_start, window_end, fetched_at, coordinate_count
FROM ({_FLAT_FEATURES})
"""

DROP_INCOMPLETE_SQL = f"""
SELECT earthquake_id, lon, lat, depth, magnitude, time, alert, significance,
       window_start, window_end, fetched_at
FROM ({_CLEAN})
"""

REJECTED_FEATURES_SQL = f"""
SELECT feature_id, window_start, window_end, fetched_at, geometry, properties, reject_reason
FROM ({_CLASSIFIED}) WHERE reject_reason IS NOT NULL
"""

VALIDATE_BATCH_SQL = f"""
SELECT window_start, window_end, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
       count(*) AS kept_rows, count(*) FILTER (WHERE significance IS NULL) AS null_significance,
       count(*) FILTER (WHERE significance IS NULL) = 0 AS passed
FROM ({_CLEAN}) GROUP BY window_start, window_end, fetch_date
"""

EVENT_TIME_TEXT_SQL = """
SELECT time_ms, epoch_ms(time_ms) AS time,
       strftime(epoch_ms(time_ms), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN time_ms % 1000 <> 0
                 THEN '.' || lpad(CAST(((time_ms % 1000) + 1000) % 1000 * 1000 AS VARCHAR), 6, '0')
                 ELSE '' END
         || '+00:00' AS time_text,
       date_trunc('day', epoch_ms(time_ms)) AS day_ts
FROM (SELECT DISTINCT properties.time AS time_ms FROM quake_features WHERE properties.time IS NOT NULL)
"""

WEB_MERCATOR_POINTS_SQL = f"""
SELECT lon, lat, 6378137 * radians(lon) AS x,
       6378137 * ln(tan(pi() / 4 + radians(greatest(least(lat, 89.999), -89.999)) / 2)) AS y
FROM (SELECT DISTINCT lon, lat FROM ({_CLEAN}))
"""

WEB_MERCATOR_RINGS_SQL = """
WITH r AS (
  SELECT shape_id, ri, rings[ri] AS ring FROM country_shapes, range(1, len(rings) + 1) AS t(ri)),
v AS (SELECT shape_id, ri, vi, ring[vi] AS p FROM r, range(1, len(ring) + 1) AS t(vi))
SELECT shape_id, CAST(ri - 1 AS INTEGER) AS ring_index, CAST(vi - 1 AS INTEGER) AS vertex_index,
       p.lon AS lon, p.lat AS lat, 6378137 * radians(p.lon) AS x,
       6378137 * ln(tan(pi() / 4 + radians(greatest(least(p.lat, 89.999), -89.999)) / 2)) AS y
FROM v
"""

NETWORK_DAILY_COUNTS_SQL = """
SELECT properties.net AS net, CAST(epoch_ms(properties.time) AS DATE) AS day,
       count(*) AS rows, count(DISTINCT feature_id) AS distinct_events
FROM quake_features WHERE properties.time IS NOT NULL GROUP BY net, day
"""

EVENT_TYPE_COUNTS_SQL = f"""
SELECT properties.net AS net, properties.type AS type, count(*) AS rows,
       count(DISTINCT feature_id) AS distinct_ids
FROM ({_CLEAN}) GROUP BY net, type
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE fetched_at >= window_end + INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(fetched_at) - epoch_us(time)) / 3600000000.0 AS max_delay_hours
FROM ({_CLEAN}) GROUP BY day
"""

WINDOW_FEATURE_COUNTS_SQL = f"""
SELECT window_start, window_end, count(*) AS rows, count(DISTINCT feature_id) AS distinct_ids,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE properties.time = epoch_ms(window_start)
                           OR properties.time = epoch_ms(window_end)) AS on_bound,
       count(*) FILTER (WHERE fetched_at >= window_end + INTERVAL 24 HOUR) AS late_rows
FROM ({_CLASSIFIED}) GROUP BY window_start, window_end
"""

FEATURE_REVISIONS_SQL = f"""
WITH c AS ({_CLEAN}),
g AS (
  SELECT earthquake_id, count(DISTINCT (time, magnitude)) AS versions, count(DISTINCT time) AS times
  FROM c GROUP BY earthquake_id HAVING count(DISTINCT (time, magnitude)) > 1),
f AS (
  SELECT earthquake_id, magnitude AS first_magnitude, time AS first_time FROM c
  QUALIFY row_number() OVER (PARTITION BY earthquake_id
          ORDER BY fetched_at, properties.updated NULLS FIRST, magnitude, time) = 1),
l AS (
  SELECT earthquake_id, magnitude AS last_magnitude, time AS last_time FROM c
  QUALIFY row_number() OVER (PARTITION BY earthquake_id
          ORDER BY fetched_at DESC, properties.updated DESC NULLS LAST, magnitude, time) = 1)
SELECT g.earthquake_id, versions, first_magnitude, first_time, last_magnitude, last_time,
       times > 1 AS time_changed
FROM g JOIN f USING (earthquake_id) JOIN l USING (earthquake_id)
"""

REPEATED_FEATURES_SQL = """
SELECT feature_id, count(*) AS rows, count(DISTINCT (window_start, window_end)) AS windows,
       count(*) - count(DISTINCT (feature_id, window_start, window_end, fetched_at, geometry, properties)) AS exact_repeats
FROM quake_features GROUP BY feature_id HAVING count(*) > 1
"""

STALE_STORED_EVENTS_SQL = f"""
WITH c AS ({_CLEAN}),
s AS (SELECT DISTINCT earthquake_id, time, magnitude AS stored_magnitude FROM quake_history),
feed AS (
  SELECT earthquake_id, time, count(DISTINCT magnitude) AS feed_versions,
         min(magnitude) AS lo, max(magnitude) AS hi
  FROM c GROUP BY earthquake_id, time),
latest AS (
  SELECT earthquake_id, time, magnitude AS latest_magnitude FROM c
  QUALIFY row_number() OVER (PARTITION BY earthquake_id, time
          ORDER BY fetched_at DESC, properties.updated DESC NULLS LAST, magnitude DESC) = 1)
SELECT s.earthquake_id, s.time, stored_magnitude, latest_magnitude, feed_versions
FROM s JOIN feed USING (earthquake_id, time) JOIN latest USING (earthquake_id, time)
WHERE lo <> stored_magnitude OR hi <> stored_magnitude
"""

_LANDING_NAME = """'earthquake_' || CASE
  WHEN window_start AT TIME ZONE 'UTC' = date_trunc('day', window_start AT TIME ZONE 'UTC')
   AND window_end AT TIME ZONE 'UTC' = date_trunc('day', window_end AT TIME ZONE 'UTC')
  THEN strftime(window_start AT TIME ZONE 'UTC', '%Y%m%d') || '-' || strftime(window_end AT TIME ZONE 'UTC', '%Y%m%d')
  ELSE strftime(window_start AT TIME ZONE 'UTC', '%Y%m%d%H%M') || '-' || strftime(window_end AT TIME ZONE 'UTC', '%Y%m%d%H%M')
END || '.json'"""

FEED_REQUEST_PARAMS_SQL = f"""
SELECT window_start, window_end,
       strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS starttime,
       strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS endtime,
       'geojson' AS format, {_LANDING_NAME} AS landing_name
FROM (SELECT DISTINCT window_start, window_end FROM fetch_runs)
"""

FETCH_WINDOW_OUTCOMES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                               ORDER BY started_at DESC, run_id DESC) AS latest_rank,
            row_number() OVER (PARTITION BY window_start, window_end
                               ORDER BY (http_status = 200) DESC, started_at, run_id) AS ok_rank
  FROM fetch_runs)
SELECT window_start, window_end, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 200) AS successes,
       count(*) FILTER (WHERE http_status = 200) > 0 AS succeeded,
       max(http_status) FILTER (WHERE latest_rank = 1) AS last_status,
       min(started_at) FILTER (WHERE http_status = 200) AS first_success_at,
       max(payload_bytes) FILTER (WHERE ok_rank = 1 AND http_status = 200) AS landed_bytes
FROM ranked GROUP BY window_start, window_end
"""

BACKFILL_MISSING_WINDOWS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d))
SELECT day, CAST(day AS TIMESTAMP) AS window_start, CAST(day + 1 AS TIMESTAMP) AS window_end
FROM days
WHERE NOT EXISTS (
  SELECT 1 FROM fetch_runs r
  WHERE r.http_status = 200
    AND r.window_start AT TIME ZONE 'UTC' <= CAST(day AS TIMESTAMP)
    AND r.window_end AT TIME ZONE 'UTC' >= CAST(day + 1 AS TIMESTAMP))
"""

PARSE_FEED_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, window_start, window_end, fetched_at, TRY_CAST(payload AS JSON) -> 'features' AS feats
  FROM feed_documents),
f AS (
  SELECT doc_id, window_start, window_end, fetched_at, i, feats -> CAST(i AS INTEGER) AS f
  FROM d, range(0, CAST(json_array_length(feats) AS BIGINT)) AS t(i)
  WHERE feats IS NOT NULL AND json_type(feats) = 'ARRAY')
SELECT doc_id, CAST(i AS INTEGER) AS feature_index, window_start, window_end, fetched_at,
       f ->> 'id' AS feature_id,
       CAST(f -> 'geometry' -> 'coordinates' AS DOUBLE[]) AS coordinates,
       CAST(f -> 'properties' ->> 'mag' AS DOUBLE) AS mag,
       CAST(f -> 'properties' ->> 'time' AS BIGINT) AS time,
       f -> 'properties' ->> 'alert' AS alert,
       CAST(f -> 'properties' ->> 'sig' AS BIGINT) AS sig
FROM f
"""

FAILED_DOCUMENT_REPORT_SQL = """
SELECT doc_id, window_start, window_end, fetched_at, CAST(strlen(payload) AS BIGINT) AS payload_bytes,
       CASE WHEN NOT json_valid(payload) THEN 'malformed JSON' ELSE 'no features list' END AS reason
FROM feed_documents
WHERE NOT json_valid(payload) OR json_type(TRY_CAST(payload AS JSON) -> 'features') IS DISTINCT FROM 'ARRAY'
"""

REJECT_REASONS_BY_WINDOW_SQL = f"""
SELECT window_start, window_end, reject_reason, count(*) AS rows, count(DISTINCT feature_id) AS distinct_ids
FROM ({_CLASSIFIED}) WHERE reject_reason IS NOT NULL
GROUP BY window_start, window_end, reject_reason
"""


def utc_output(sql: str, *columns: str) -> str:
    """``sql`` with the named timestamp columns given as UTC wall-clock
    timestamps without a time zone, the way Spark returns timestamps."""
    cols = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" for c in columns)
    return f"SELECT * REPLACE ({cols}) FROM ({sql})"


# Timestamps these statements pass through from the tables come out as UTC
# wall-clock values.
_WINDOW = ("window_start", "window_end")
FLATTEN_FEATURES_SQL = utc_output(FLATTEN_FEATURES_SQL, *_WINDOW, "fetched_at")
DROP_INCOMPLETE_SQL = utc_output(DROP_INCOMPLETE_SQL, *_WINDOW, "fetched_at")
REJECTED_FEATURES_SQL = utc_output(REJECTED_FEATURES_SQL, *_WINDOW, "fetched_at")
VALIDATE_BATCH_SQL = utc_output(VALIDATE_BATCH_SQL, *_WINDOW)
WINDOW_FEATURE_COUNTS_SQL = utc_output(WINDOW_FEATURE_COUNTS_SQL, *_WINDOW)
REJECT_REASONS_BY_WINDOW_SQL = utc_output(REJECT_REASONS_BY_WINDOW_SQL, *_WINDOW)
FEED_REQUEST_PARAMS_SQL = utc_output(FEED_REQUEST_PARAMS_SQL, *_WINDOW)
FETCH_WINDOW_OUTCOMES_SQL = utc_output(FETCH_WINDOW_OUTCOMES_SQL, *_WINDOW, "first_success_at")
PARSE_FEED_DOCUMENTS_SQL = utc_output(PARSE_FEED_DOCUMENTS_SQL, *_WINDOW, "fetched_at")
FAILED_DOCUMENT_REPORT_SQL = utc_output(FAILED_DOCUMENT_REPORT_SQL, *_WINDOW, "fetched_at")
DUPLICATE_STORED_KEYS_SQL = utc_output(DUPLICATE_STORED_KEYS_SQL, "time")
EVENT_MAP_POINTS_SQL = utc_output(EVENT_MAP_POINTS_SQL, "time")
TOP_SIGNIFICANT_EVENTS_SQL = utc_output(TOP_SIGNIFICANT_EVENTS_SQL, "time")
STALE_STORED_EVENTS_SQL = utc_output(STALE_STORED_EVENTS_SQL, "time")
