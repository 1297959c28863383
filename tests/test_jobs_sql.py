"""Jobs that geocode, merge and maintain summaries agree with a brute-force
SQL statement of their result (every point against every boundary edge)."""

import os

import pytest

from seisflow.plans import jobs
from tests.sqlcheck import diff, duck

CASES = [
    ("nearest_country", jobs.nearest_country, jobs.NEAREST_COUNTRY_SQL),
    ("geocode_events", jobs.geocode_events, jobs.GEOCODE_EVENTS_SQL),
    ("merge_insert_new", jobs.merge_insert_new, jobs.MERGE_INSERT_NEW_SQL),
    ("ingest_feed_windows", jobs.ingest_feed_windows, jobs.INGEST_FEED_WINDOWS_SQL),
    ("ingest_raw_documents", jobs.ingest_raw_documents, jobs.INGEST_RAW_DOCUMENTS_SQL),
    ("incremental_daily_summary", jobs.incremental_daily_summary, jobs.INCREMENTAL_DAILY_SUMMARY_SQL),
    ("daily_ingest_and_refresh", jobs.daily_ingest_and_refresh, jobs.DAILY_INGEST_AND_REFRESH_SQL),
    ("high_water_filter", jobs.high_water_filter, jobs.HIGH_WATER_FILTER_SQL),
    ("high_water_daily_summary", jobs.high_water_daily_summary, jobs.HIGH_WATER_DAILY_SUMMARY_SQL),
    ("summary_reconcile", jobs.summary_reconcile, jobs.SUMMARY_RECONCILE_SQL),
    ("summary_drift", jobs.summary_drift, jobs.SUMMARY_DRIFT_SQL),
    ("merge_upsert_daily", jobs.merge_upsert_daily, jobs.MERGE_UPSERT_DAILY_SQL),
    ("regeocode_history", jobs.regeocode_history, jobs.REGEOCODE_HISTORY_SQL),
    ("refresh_summaries", jobs.refresh_summaries, jobs.REFRESH_SUMMARIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, query, sql):
    data_dir = os.path.join(data_root, scale)
    missing, extra = diff(query(spark, data_dir), duck(data_dir), sql)
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
