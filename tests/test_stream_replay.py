"""The stream queries end equal to the batch jobs."""

import os

from seisflow.plans import jobs, reports
from seisflow.plans.streams import stream_fetch_monitor, stream_ingest_features, stream_raw_documents


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_streams_equal_batch(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for stream, batch in [
        (stream_fetch_monitor, reports.fetch_window_outcomes),
        (stream_ingest_features, jobs.ingest_feed_windows),
        (stream_raw_documents, jobs.ingest_raw_documents),
    ]:
        assert _rows(stream(spark, sf)) == _rows(batch(spark, sf)), stream.__name__
