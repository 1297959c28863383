"""Jobs that build and maintain stored tables.

Each takes a session and the folder holding the input tables. It opens a new
warehouse folder under the session's shared checkpoint folder, loads the
stored fact table export (``quake_history``) as the warehouse's fact table,
runs the work, and returns the resulting table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.clean import drop_incomplete
from seisflow.operators.geocode import BoundaryIndex, assign_country, shared_index
from seisflow.operators.history_reports import scan_days
from seisflow.operators.summaries import (
    after_high_water,
    daily_summary,
    high_water_mark,
    high_water_refresh,
    reconcile_days,
    summary_drift as drift_rows,
    upsert_daily,
)
from seisflow.plans.reports import utc_output
from seisflow.plans.warehouse import Warehouse
from seisflow.schemas import DAILY_SUMMARY_COLUMNS, FACT_COLUMNS
from seisflow.session import configure, new_run_dir, shared_root, spread_over_cores
from seisflow.sources import tables
from seisflow.sources.documents import LANDING, land_documents
from seisflow.sources.store import FactStore, input_version, join_path, stored_once

GEOCODED_COLUMNS = [
    "earthquake_id",
    "position",
    "depth",
    "magnitude",
    "time",
    "alert",
    "significance",
    "country",
    "continent",
    "window_start",
    "window_end",
    "fetched_at",
]


def _stored_history(spark: SparkSession, data_dir: str) -> str:
    """The stored events in the fact table's layout. They are laid out once
    for each version of the input; later jobs read the same table."""
    version = input_version(spark, tables.table_path(data_dir, "quake_history"))
    return stored_once(
        spark,
        join_path(shared_root(spark), "seisflow", "stored", f"facts-{version}"),
        lambda path: FactStore(spark, path).write_all(tables.history(spark, data_dir)),
    )


def _warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A warehouse of its own that continues the stored history."""
    configure(spark)
    return Warehouse(spark, new_run_dir(spark, job), base=_stored_history(spark, data_dir))


def _index(spark: SparkSession, data_dir: str) -> BoundaryIndex:
    return shared_index(tables.boundaries(spark, data_dir))


def _ingested(spark: SparkSession, data_dir: str, job: str, summary_first: bool = True):
    """A warehouse seeded with the stored history (and its daily summary),
    after ingesting every feed window."""
    wh = _warehouse(spark, data_dir, job)
    if summary_first:
        wh.refresh_daily(None)
    report = wh.ingest(tables.features(spark, data_dir), _index(spark, data_dir))
    return wh, report


# -- geocoding ------------------------------------------------------------


def geocoded_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = drop_incomplete(spread_over_cores(tables.features(spark, data_dir)))
    located = assign_country(clean, _index(spark, data_dir))
    return located.withColumn(
        "position", F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat"))
    ).select(*GEOCODED_COLUMNS)


def geocode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean feed row with its country (``Unknown`` when none is within
    reach) and continent."""
    configure(spark)
    return geocoded_clean_rows(spark, data_dir)


def nearest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest boundary within 300 km (projected) of each distinct clean position."""
    configure(spark)
    points = drop_incomplete(tables.features(spark, data_dir)).select("lon", "lat").distinct()
    return _index(spark, data_dir).nearest(points).select(
        "lon", "lat", "country", "continent", "distance"
    )


def regeocode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-assign country and continent of every stored event with the current
    boundaries, flag what changed, and rewrite the stored days that changed."""
    configure(spark)
    wh = Warehouse(spark, new_run_dir(spark, "regeocode_history"))
    wh.seed_facts(tables.history(spark, data_dir))
    return wh.regeocode(_index(spark, data_dir))


# -- merge and ingest -----------------------------------------------------


def ingest_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ingest over every feed window into the day-partitioned fact table."""
    wh, _ = _ingested(spark, data_dir, "ingest_feed_windows", summary_first=False)
    return wh.read_facts()


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the insert-only merge of geocoded feed rows."""
    wh, _ = _ingested(spark, data_dir, "merge_insert_new", summary_first=False)
    return wh.read_facts().select(*FACT_COLUMNS)


def ingest_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ingest starting from raw FeatureCollection documents; each
    document is a landing of its own and one that fails to parse is reported
    and merges nothing."""
    wh = _warehouse(spark, data_dir, "ingest_raw_documents")
    wh.ingest_documents(tables.documents(spark, data_dir), _index(spark, data_dir))
    return wh.read_facts()


def daily_ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feed windows, then bring both summaries up to date."""
    wh, report = _ingested(spark, data_dir, "daily_ingest_and_refresh")
    wh.refresh_daily(report.touched_days)
    wh.refresh_magnitude()
    return wh.daily.read()


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary after an ingest, recomputing every touched day."""
    wh, report = _ingested(spark, data_dir, "incremental_daily_summary")
    wh.refresh_daily(report.touched_days)
    return wh.daily.read()


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged fact rows after the high-water mark of the history's daily summary."""
    mark = high_water_mark(daily_summary(tables.history(spark, data_dir)))
    wh, _ = _ingested(spark, data_dir, "high_water_filter", summary_first=False)
    recent = wh.read_facts().where(F.col("event_date") >= F.lit(mark.date()))
    return after_high_water(recent, mark).select(*FACT_COLUMNS)


def high_water_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary maintained by high-water mark, gaps included."""
    wh, _ = _ingested(spark, data_dir, "high_water_daily_summary")
    wh.refresh_daily_high_water()
    return wh.daily.read()


def summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose daily summary (of the stored history) disagrees with the
    merged fact table."""
    wh, _ = _ingested(spark, data_dir, "summary_reconcile", summary_first=False)
    return reconcile_days(wh.read_facts(), daily_summary(tables.history(spark, data_dir)))


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the high-water-mark summary and a touched-days refresh disagree."""
    wh, report = _ingested(spark, data_dir, "summary_drift")
    hwm_path = join_path(wh.root, "daily_summary_high_water")
    hwm = high_water_refresh(wh.daily.read(), wh.read_facts())
    hwm.write.mode("overwrite").parquet(hwm_path)
    wh.refresh_daily(report.touched_days)
    return drift_rows(spark.read.schema(hwm.schema).parquet(hwm_path), wh.daily.read())


def merge_upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily summary of all clean feed rows into the daily summary
    of the stored history, keyed by day and country."""
    configure(spark)
    target = daily_summary(tables.history(spark, data_dir))
    delta = daily_summary(geocoded_clean_rows(spark, data_dir))
    path = join_path(new_run_dir(spark, "merge_upsert_daily"), "delta")
    delta.write.parquet(path)
    delta = spark.read.schema(delta.schema).parquet(path)
    return upsert_daily(target, delta).select(*DAILY_SUMMARY_COLUMNS)


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly refresh: bring the daily and magnitude summaries up to date with
    the stored fact table."""
    wh = _warehouse(spark, data_dir, "refresh_summaries")
    wh.refresh_summaries()
    return wh.daily.read()


# -- storage layout -------------------------------------------------------


def write_fact_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the stored events out by UTC day; rows per day read back."""
    wh = _warehouse(spark, data_dir, "write_fact_partitioned")
    return wh.read_facts().groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


# The range the day-scan job reads: 2024-01-10 up to, not including, 2024-01-20.
SCAN_START = dt.datetime(2024, 1, 10)
SCAN_END = dt.datetime(2024, 1, 20)


def scan_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events of a time range, reading only the days in range."""
    wh = _warehouse(spark, data_dir, "scan_fact_days")
    return scan_days(wh.read_facts(), SCAN_START, SCAN_END)


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the boundary set once as a dimension table. While the input is
    unchanged, later runs read the stored table and write nothing."""
    configure(spark)
    rows = tables.boundaries(spark, data_dir).select("shape_id", "country", "continent", "rings")
    version = input_version(spark, tables.table_path(data_dir, "country_shapes"))
    path = stored_once(
        spark,
        join_path(shared_root(spark), "seisflow", "stored", f"boundaries-{version}"),
        lambda new: rows.write.parquet(new),
    )
    return spark.read.schema(rows.schema).parquet(path)


def land_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each raw feed response byte for byte under its window's name."""
    configure(spark)
    path = join_path(new_run_dir(spark, "land_raw_documents"), "landing")
    land_documents(tables.documents(spark, data_dir), path)
    return spark.read.schema(LANDING).parquet(path).select(
        "landing_name", "window_start", "window_end", "doc_id", "payload_bytes", "payload"
    )


# -- what the jobs return, stated in SQL (DuckDB dialect) -------------------

WRITE_FACT_PARTITIONED_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows
FROM quake_history GROUP BY event_date
"""

SCAN_FACT_DAYS_SQL = """
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM quake_history
WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2024-01-10 00:00:00'
  AND time AT TIME ZONE 'UTC' < TIMESTAMP '2024-01-20 00:00:00'
"""

LOAD_BOUNDARIES_SQL = """
SELECT shape_id, country, continent, rings FROM country_shapes
"""

LAND_RAW_DOCUMENTS_SQL = """
SELECT 'earthquake_' || CASE
         WHEN window_start AT TIME ZONE 'UTC' = date_trunc('day', window_start AT TIME ZONE 'UTC')
          AND window_end AT TIME ZONE 'UTC' = date_trunc('day', window_end AT TIME ZONE 'UTC')
         THEN strftime(window_start AT TIME ZONE 'UTC', '%Y%m%d') || '-' || strftime(window_end AT TIME ZONE 'UTC', '%Y%m%d')
         ELSE strftime(window_start AT TIME ZONE 'UTC', '%Y%m%d%H%M') || '-' || strftime(window_end AT TIME ZONE 'UTC', '%Y%m%d%H%M')
       END || '.json' AS landing_name,
       window_start, window_end, doc_id, CAST(strlen(payload) AS BIGINT) AS payload_bytes, payload
FROM feed_documents
QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY fetched_at DESC, doc_id DESC) = 1
"""


# The jobs below geocode and merge. Their SQL finds the nearest boundary by
# brute force: every point against every edge of every shape whose bounding
# box, widened by the cap, holds the point; the even-odd crossing count and
# the exact segment distance are computed pair by pair.

_R = "6378137"


def _merc_y(lat: str) -> str:
    return f"{_R} * ln(tan(pi() / 4 + radians(greatest(least({lat}, 89.999), -89.999)) / 2))"


_EDGES = f"""
  rings AS (SELECT shape_id, country, continent, ri, rings[ri] AS ring
            FROM country_shapes, range(1, len(rings) + 1) AS t(ri)),
  verts AS (SELECT shape_id, country, continent, ri, vi, len(ring) AS n,
                   {_R} * radians(ring[vi].lon) AS x, {_merc_y('ring[vi].lat')} AS y
            FROM rings, range(1, len(ring) + 1) AS t(vi)),
  edges AS (SELECT a.shape_id, a.country, a.continent, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
            FROM verts a JOIN verts b
              ON a.shape_id = b.shape_id AND a.ri = b.ri AND b.vi = a.vi % a.n + 1
            WHERE NOT (a.x = b.x AND a.y = b.y)),
  boxes AS (SELECT shape_id, min(least(x1, x2)) - 300000 AS x0, max(greatest(x1, x2)) + 300000 AS x9,
                   min(least(y1, y2)) - 300000 AS y0, max(greatest(y1, y2)) + 300000 AS y9
            FROM edges GROUP BY shape_id)"""


def _nearest(points: str) -> str:
    """SQL CTEs ending in ``nearest(lon, lat, country, continent, distance)``
    for the distinct (lon, lat) of the ``points`` query."""
    return f"""{_EDGES},
  pts AS (SELECT DISTINCT lon, lat, {_R} * radians(lon) AS px, {_merc_y('lat')} AS py FROM ({points})),
  near_boxes AS (SELECT p.*, b.shape_id FROM pts p JOIN boxes b
                 ON p.px BETWEEN b.x0 AND b.x9 AND p.py BETWEEN b.y0 AND b.y9),
  pair AS (
    SELECT p.lon, p.lat, e.country, e.continent, e.shape_id,
           CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                 AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END AS crossing,
           greatest(0.0, least(1.0, ((p.px - e.x1) * (e.x2 - e.x1) + (p.py - e.y1) * (e.y2 - e.y1))
                    / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) AS t,
           p.px, p.py, e.x1, e.y1, e.x2, e.y2
    FROM near_boxes p JOIN edges e ON p.shape_id = e.shape_id),
  per_shape AS (
    SELECT lon, lat, shape_id, country, continent,
           CASE WHEN sum(crossing) % 2 = 1 THEN 0.0
                ELSE min(sqrt(pow(x1 + t * (x2 - x1) - px, 2) + pow(y1 + t * (y2 - y1) - py, 2))) END AS distance
    FROM pair GROUP BY lon, lat, shape_id, country, continent),
  best AS (
    SELECT lon, lat, country, continent, distance FROM per_shape WHERE distance <= 300000
    QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY distance, country, continent NULLS FIRST) = 1),
  nearest AS (
    SELECT p.lon, p.lat, b.country, b.continent, b.distance
    FROM (SELECT DISTINCT lon, lat FROM pts) p LEFT JOIN best b ON p.lon = b.lon AND p.lat = b.lat)"""


_CLEAN_FEATURES = f"""
SELECT * FROM (
  SELECT feature_id AS earthquake_id,
         geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat, geometry.coordinates[3] AS depth,
         properties.mag AS magnitude, epoch_ms(properties.time) AS time,
         properties.alert AS alert, properties.sig AS significance,
         window_start, window_end, fetched_at,
         CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
         len(geometry.coordinates) AS n
  FROM quake_features)
WHERE n = 3 AND earthquake_id IS NOT NULL AND time IS NOT NULL
  AND lon IS NOT NULL AND lat IS NOT NULL AND depth IS NOT NULL AND magnitude IS NOT NULL
  AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(depth) AND NOT isnan(magnitude)"""

NEAREST_COUNTRY_SQL = f"""
WITH {_nearest(_CLEAN_FEATURES)}
SELECT lon, lat, country, continent, distance FROM nearest
"""

_GEOCODED = f"""{_nearest(_CLEAN_FEATURES)},
  geocoded AS (
    SELECT c.earthquake_id, struct_pack(lon := c.lon, lat := c.lat) AS position, c.depth, c.magnitude,
           c.time, c.alert, c.significance,
           coalesce(nullif(n.country, ''), 'Unknown') AS country, n.continent,
           c.window_start, c.window_end, c.fetched_at, c.fetch_date
    FROM ({_CLEAN_FEATURES}) c JOIN nearest n ON c.lon = n.lon AND c.lat = n.lat)"""

GEOCODE_EVENTS_SQL = f"""
WITH {_GEOCODED}
SELECT earthquake_id, position, depth, magnitude, time, alert, significance, country, continent,
       window_start, window_end, fetched_at
FROM geocoded
"""

_HISTORY = """
SELECT earthquake_id, position, depth, magnitude, time AT TIME ZONE 'UTC' AS time, alert,
       significance, country, continent FROM quake_history"""

_FACT_COLS = "earthquake_id, position, depth, magnitude, time, alert, significance, country, continent"

_MERGED = f"""{_GEOCODED},
  passed AS (SELECT window_start, window_end, fetch_date FROM geocoded
             GROUP BY window_start, window_end, fetch_date
             HAVING count(*) FILTER (WHERE significance IS NULL) = 0),
  src AS (SELECT g.* FROM geocoded g SEMI JOIN passed p
          ON g.window_start = p.window_start AND g.window_end = p.window_end AND g.fetch_date = p.fetch_date),
  firsts AS (SELECT earthquake_id, time, window_start AS fws, window_end AS fwe, fetch_date AS ffd FROM src
             QUALIFY row_number() OVER (PARTITION BY earthquake_id, time
                     ORDER BY fetched_at, window_start, window_end, fetch_date) = 1),
  history AS ({_HISTORY}),
  new_keys AS (SELECT f.* FROM firsts f ANTI JOIN history h ON f.earthquake_id = h.earthquake_id AND f.time = h.time),
  added AS (SELECT s.* FROM src s JOIN new_keys k
            ON s.earthquake_id = k.earthquake_id AND s.time = k.time
           AND s.window_start = k.fws AND s.window_end = k.fwe AND s.fetch_date = k.ffd),
  merged AS (SELECT {_FACT_COLS} FROM history UNION ALL SELECT {_FACT_COLS} FROM added)"""

MERGE_INSERT_NEW_SQL = f"""
WITH {_MERGED}
SELECT * FROM merged
"""

INGEST_FEED_WINDOWS_SQL = f"""
WITH {_MERGED}
SELECT *, CAST(time AS DATE) AS event_date FROM merged
"""


def _daily(source: str) -> str:
    return f"""
    SELECT country, continent, date_trunc('day', time) AS day_ts, count(*) AS earthquakes_count,
           avg(magnitude) AS avg_magnitude, avg(depth) AS avg_depth, avg(significance) AS avg_significance
    FROM {source} WHERE country IS NOT NULL GROUP BY country, continent, day_ts"""


INCREMENTAL_DAILY_SUMMARY_SQL = f"""
WITH {_MERGED}
{_daily('merged')}
"""

DAILY_INGEST_AND_REFRESH_SQL = INCREMENTAL_DAILY_SUMMARY_SQL

REFRESH_SUMMARIES_SQL = f"""
WITH history AS ({_HISTORY})
{_daily('history')}
"""

_MAGNITUDE_OF_MERGED = """
SELECT country, continent,
       CASE WHEN magnitude < 4 THEN 'Minor' WHEN magnitude < 5 THEN 'Light'
            WHEN magnitude < 6 THEN 'Moderate' WHEN magnitude < 7 THEN 'Strong'
            WHEN magnitude < 8 THEN 'Major' ELSE 'Great' END AS magnitude_category,
       count(*) AS earthquake_count
FROM merged WHERE country IS NOT NULL AND magnitude >= 3 AND NOT isnan(magnitude)
GROUP BY country, continent, magnitude_category"""

MAGNITUDE_SUMMARY_AFTER_INGEST_SQL = f"""
WITH {_MERGED}
{_MAGNITUDE_OF_MERGED}
"""

HIGH_WATER_FILTER_SQL = f"""
WITH {_MERGED},
  mark AS (SELECT max(date_trunc('day', time)) AS h FROM history WHERE country IS NOT NULL)
SELECT m.* FROM merged m, mark
WHERE m.country IS NOT NULL AND (mark.h IS NULL OR m.time > mark.h)
"""

HIGH_WATER_DAILY_SUMMARY_SQL = f"""
WITH {_MERGED},
  target AS ({_daily('history')}),
  mark AS (SELECT max(day_ts) AS h FROM target),
  recent AS (SELECT m.* FROM merged m, mark WHERE m.time > mark.h),
  delta AS ({_daily('recent')})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM delta d WHERE d.day_ts = t.day_ts AND d.country = t.country)
UNION ALL SELECT * FROM delta
"""

SUMMARY_RECONCILE_SQL = f"""
WITH {_MERGED},
  f AS (SELECT date_trunc('day', time) AS day_ts, count(*) AS fact_count FROM merged
        WHERE country IS NOT NULL GROUP BY day_ts),
  s AS (SELECT day_ts, sum(earthquakes_count) AS summary_count FROM ({_daily('history')}) GROUP BY day_ts)
SELECT coalesce(f.day_ts, s.day_ts) AS day_ts, CAST(coalesce(fact_count, 0) AS BIGINT) AS fact_count,
       CAST(coalesce(summary_count, 0) AS BIGINT) AS summary_count
FROM f FULL OUTER JOIN s ON f.day_ts = s.day_ts
WHERE coalesce(fact_count, 0) <> coalesce(summary_count, 0)
"""

SUMMARY_DRIFT_SQL = f"""
WITH {_MERGED},
  target AS ({_daily('history')}),
  mark AS (SELECT max(day_ts) AS h FROM target),
  recent AS (SELECT m.* FROM merged m, mark WHERE m.time > mark.h),
  delta AS ({_daily('recent')}),
  hwm AS (SELECT * FROM target t WHERE NOT EXISTS (
            SELECT 1 FROM delta d WHERE d.day_ts = t.day_ts AND d.country = t.country)
          UNION ALL SELECT * FROM delta),
  fullb AS ({_daily('merged')})
SELECT coalesce(a.country, b.country) AS country,
       CASE WHEN a.country IS NOT NULL THEN a.continent ELSE b.continent END AS continent,
       coalesce(a.day_ts, b.day_ts) AS day_ts,
       a.earthquakes_count AS hwm_count, b.earthquakes_count AS full_count,
       a.avg_magnitude AS hwm_avg_magnitude, b.avg_magnitude AS full_avg_magnitude
FROM hwm a FULL OUTER JOIN fullb b
  ON a.country = b.country AND a.continent IS NOT DISTINCT FROM b.continent AND a.day_ts = b.day_ts
WHERE a.country IS NULL OR b.country IS NULL OR a.earthquakes_count <> b.earthquakes_count
   OR abs(a.avg_magnitude - b.avg_magnitude) > 1e-9 * greatest(abs(a.avg_magnitude), abs(b.avg_magnitude))
"""

MERGE_UPSERT_DAILY_SQL = f"""
WITH {_GEOCODED},
  history AS ({_HISTORY}),
  target AS ({_daily('history')}),
  delta AS ({_daily('geocoded')})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM delta d WHERE d.day_ts = t.day_ts AND d.country = t.country)
UNION ALL SELECT * FROM delta
"""

REGEOCODE_HISTORY_SQL = f"""
WITH {_nearest("SELECT position.lon AS lon, position.lat AS lat FROM quake_history")}
SELECT h.earthquake_id, h.position, h.depth, h.magnitude, h.time, h.alert, h.significance,
       coalesce(nullif(n.country, ''), 'Unknown') AS country, n.continent,
       h.country AS old_country, h.continent AS old_continent,
       NOT (coalesce(nullif(n.country, ''), 'Unknown') IS NOT DISTINCT FROM h.country
            AND n.continent IS NOT DISTINCT FROM h.continent) AS changed
FROM quake_history h JOIN nearest n ON h.position.lon = n.lon AND h.position.lat = n.lat
"""

_CLEAN_DOCUMENT_FEATURES = """
SELECT * FROM (
  SELECT doc_id, feature_id AS earthquake_id,
         coordinates[1] AS lon, coordinates[2] AS lat, coordinates[3] AS depth,
         mag AS magnitude, epoch_ms(time) AS time, alert, sig AS significance,
         window_start, window_end, fetched_at, len(coordinates) AS n
  FROM ({parsed}))
WHERE n = 3 AND earthquake_id IS NOT NULL AND time IS NOT NULL
  AND lon IS NOT NULL AND lat IS NOT NULL AND depth IS NOT NULL AND magnitude IS NOT NULL
  AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(depth) AND NOT isnan(magnitude)"""


def _documents_merged() -> str:
    from seisflow.plans.reports import PARSE_FEED_DOCUMENTS_SQL

    clean = _CLEAN_DOCUMENT_FEATURES.format(parsed=PARSE_FEED_DOCUMENTS_SQL)
    return f"""{_nearest(clean)},
  geocoded AS (
    SELECT c.doc_id, c.earthquake_id, struct_pack(lon := c.lon, lat := c.lat) AS position, c.depth,
           c.magnitude, c.time, c.alert, c.significance,
           coalesce(nullif(n.country, ''), 'Unknown') AS country, n.continent,
           c.window_start, c.fetched_at
    FROM ({clean}) c JOIN nearest n ON c.lon = n.lon AND c.lat = n.lat),
  passed AS (SELECT doc_id FROM geocoded GROUP BY doc_id
             HAVING count(*) FILTER (WHERE significance IS NULL) = 0),
  src AS (SELECT g.* FROM geocoded g SEMI JOIN passed p ON g.doc_id = p.doc_id),
  firsts AS (SELECT earthquake_id, time, doc_id AS fdoc FROM src
             QUALIFY row_number() OVER (PARTITION BY earthquake_id, time
                     ORDER BY fetched_at, window_start, doc_id) = 1),
  history AS ({_HISTORY}),
  new_keys AS (SELECT f.* FROM firsts f ANTI JOIN history h ON f.earthquake_id = h.earthquake_id AND f.time = h.time),
  added AS (SELECT s.* FROM src s JOIN new_keys k
            ON s.earthquake_id = k.earthquake_id AND s.time = k.time AND s.doc_id = k.fdoc),
  merged AS (SELECT {_FACT_COLS} FROM history UNION ALL SELECT {_FACT_COLS} FROM added)"""


INGEST_RAW_DOCUMENTS_SQL = f"""
WITH {_documents_merged()}
SELECT *, CAST(time AS DATE) AS event_date FROM merged
"""


# Timestamps these statements pass through from the tables come out as UTC
# wall-clock values.
GEOCODE_EVENTS_SQL = utc_output(GEOCODE_EVENTS_SQL, "window_start", "window_end", "fetched_at")
REGEOCODE_HISTORY_SQL = utc_output(REGEOCODE_HISTORY_SQL, "time")
SCAN_FACT_DAYS_SQL = utc_output(SCAN_FACT_DAYS_SQL, "time")
LAND_RAW_DOCUMENTS_SQL = utc_output(LAND_RAW_DOCUMENTS_SQL, "window_start", "window_end")
