"""Each query with a SQL statement of its result agrees with DuckDB running
that statement over the same tables, on the small scale and on the odd
tables (nulls, repeated rows and repeated keys)."""

import os

import pytest

from seisflow.plans import jobs, reports
from tests.sqlcheck import diff, duck

CASES = [
    ("alert_level_counts", reports.alert_level_counts, reports.ALERT_LEVEL_COUNTS_SQL),
    ("country_daily_summary", reports.country_daily_summary, reports.COUNTRY_DAILY_SUMMARY_SQL),
    ("magnitude_summary", reports.magnitude_summary_report, reports.MAGNITUDE_SUMMARY_SQL),
    ("magnitude_category", reports.magnitude_category, reports.MAGNITUDE_CATEGORY_SQL),
    ("magnitude_histogram", reports.magnitude_histogram, reports.MAGNITUDE_HISTOGRAM_SQL),
    ("event_density_grid", reports.event_density_grid, reports.EVENT_DENSITY_GRID_SQL),
    ("event_map_points", reports.event_map_points, reports.EVENT_MAP_POINTS_SQL),
    ("duplicate_stored_keys", reports.duplicate_stored_keys, reports.DUPLICATE_STORED_KEYS_SQL),
    ("fact_quality_report", reports.fact_quality_report, reports.FACT_QUALITY_REPORT_SQL),
    ("unknown_share_by_day", reports.unknown_share_by_day, reports.UNKNOWN_SHARE_BY_DAY_SQL),
    ("most_severe_countries", reports.most_severe_countries, reports.MOST_SEVERE_COUNTRIES_SQL),
    ("top_significant_events", reports.top_significant_events, reports.TOP_SIGNIFICANT_EVENTS_SQL),
    ("country_continent_conflicts", reports.country_continent_conflicts, reports.COUNTRY_CONTINENT_CONFLICTS_SQL),
    ("continent_magnitude_series", reports.continent_magnitude_series, reports.CONTINENT_MAGNITUDE_SERIES_SQL),
    ("country_avg_magnitude", reports.country_avg_magnitude, reports.COUNTRY_AVG_MAGNITUDE_SQL),
    ("event_distribution", reports.event_distribution, reports.EVENT_DISTRIBUTION_SQL),
    ("flatten_features", reports.flatten_features, reports.FLATTEN_FEATURES_SQL),
    ("drop_incomplete", reports.drop_incomplete, reports.DROP_INCOMPLETE_SQL),
    ("rejected_features", reports.rejected_features, reports.REJECTED_FEATURES_SQL),
    ("validate_batch", reports.validate_batch, reports.VALIDATE_BATCH_SQL),
    ("event_time_text", reports.event_time_text, reports.EVENT_TIME_TEXT_SQL),
    ("web_mercator_points", reports.web_mercator_points, reports.WEB_MERCATOR_POINTS_SQL),
    ("web_mercator_rings", reports.web_mercator_rings, reports.WEB_MERCATOR_RINGS_SQL),
    ("network_daily_counts", reports.network_daily_counts, reports.NETWORK_DAILY_COUNTS_SQL),
    ("event_type_counts", reports.event_type_counts, reports.EVENT_TYPE_COUNTS_SQL),
    ("late_arrivals", reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    ("window_feature_counts", reports.window_feature_counts, reports.WINDOW_FEATURE_COUNTS_SQL),
    ("feature_revisions", reports.feature_revisions, reports.FEATURE_REVISIONS_SQL),
    ("repeated_features", reports.repeated_features, reports.REPEATED_FEATURES_SQL),
    ("stale_stored_events", reports.stale_stored_events, reports.STALE_STORED_EVENTS_SQL),
    ("feed_request_params", reports.feed_request_params, reports.FEED_REQUEST_PARAMS_SQL),
    ("fetch_window_outcomes", reports.fetch_window_outcomes, reports.FETCH_WINDOW_OUTCOMES_SQL),
    ("backfill_missing_windows", reports.backfill_missing_windows, reports.BACKFILL_MISSING_WINDOWS_SQL),
    ("failed_document_report", reports.failed_document_report, reports.FAILED_DOCUMENT_REPORT_SQL),
    ("reject_reasons_by_window", reports.reject_reasons_by_window, reports.REJECT_REASONS_BY_WINDOW_SQL),
    ("parse_feed_documents", reports.parse_feed_documents, reports.PARSE_FEED_DOCUMENTS_SQL),
    ("write_fact_partitioned", jobs.write_fact_partitioned, jobs.WRITE_FACT_PARTITIONED_SQL),
    ("scan_fact_days", jobs.scan_fact_days, jobs.SCAN_FACT_DAYS_SQL),
    ("load_boundaries", jobs.load_boundaries, jobs.LOAD_BOUNDARIES_SQL),
    ("land_raw_documents", jobs.land_raw_documents, jobs.LAND_RAW_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, query, sql):
    data_dir = os.path.join(data_root, scale)
    missing, extra = diff(query(spark, data_dir), duck(data_dir), sql)
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
