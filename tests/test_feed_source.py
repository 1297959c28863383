"""The feed data source fetches each window in its own partition through the
fetch function it is given; here a function that reads local files."""

import json
import os

from seisflow.sources.documents import parse_feed_documents
from seisflow.sources.feed import read_feed, request_params
from tests.helpers import ts


def test_request_params():
    assert request_params(ts(2025, 1, 1), ts(2025, 1, 2)) == {
        "starttime": "2025-01-01T00:00:00Z", "endtime": "2025-01-02T00:00:00Z", "format": "geojson"
    }


def test_reads_one_partition_per_window(spark, tmp_path):
    folder = tmp_path / "bodies"
    folder.mkdir()
    # Made-up feed bodies, one per day, standing in for the remote service.
    for day in (1, 2, 3):
        body = {"type": "FeatureCollection", "features": [
            {"id": f"ev{day}", "properties": {"mag": 3.0 + day, "time": 1735689600000 + day, "sig": day},
             "geometry": {"coordinates": [1.0, 2.0, 3.0]}}]}
        (folder / f"2025-01-0{day}.json").write_text(json.dumps(body))
    base = str(folder)

    def local_fetch(base_url, params):
        with open(os.path.join(base_url, params["starttime"][:10] + ".json"), "rb") as f:
            return f.read()

    windows = spark.createDataFrame(
        [(ts(2025, 1, d), ts(2025, 1, d + 1)) for d in (1, 2, 3)] + [(ts(2025, 1, 1), ts(2025, 1, 2))],
        "window_start timestamp, window_end timestamp",
    )
    docs = read_feed(spark, windows, base, local_fetch)
    assert docs.rdd.getNumPartitions() == 3
    rows = docs.collect()
    assert sorted(r.window_start.day for r in rows) == [1, 2, 3]
    feats = parse_feed_documents(docs.withColumn("doc_id", docs.window_start.cast("long"))).collect()
    assert sorted(f.feature_id for f in feats) == ["ev1", "ev2", "ev3"]
