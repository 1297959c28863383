"""The event feed as a Spark data source: one partition per requested window.

``spark.read.format("quake_feed")`` turns a list of windows into raw feed
responses, fetching the windows in parallel on the executors. Each row is
``(window_start, window_end, fetched_at, payload)``, ready for landing and
parsing. The fetch itself is a plain function given by the caller
(``fetcher(base_url, params) -> bytes``), so the source has no opinion on the
transport; the default uses ``urllib``. An HTTP error fails the task and Spark
retries it, like any task.

Windows are passed as the option ``windows``: JSON text of
``[[start_iso, end_iso], ...]``. Use :func:`read_feed` to build it from a
DataFrame of windows (for example the ones :func:`backfill_missing_windows`
lists).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

FEED_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

Fetcher = Callable[[str, dict], bytes]


def request_params(start: dt.datetime, end: dt.datetime) -> dict:
    """The feed's query parameters for one window: ISO 8601 bounds with ``Z``."""
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    return {"starttime": start.strftime(fmt), "endtime": end.strftime(fmt), "format": "geojson"}


def http_fetch(base_url: str, params: dict) -> bytes:
    """GET ``base_url`` with ``params``; raises on an HTTP error status."""
    url = f"{base_url}?{urllib.parse.urlencode(params)}"
    with urllib.request.urlopen(url, timeout=300) as response:
        return response.read()


class _Window(InputPartition):
    def __init__(self, start: str, end: str):
        self.start = start
        self.end = end


def _utc(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict, fetcher: Fetcher):
        self.windows = json.loads(options["windows"])
        self.base_url = options.get("base_url", "")
        self.fetcher = fetcher

    def partitions(self) -> list[InputPartition]:
        return [_Window(s, e) for s, e in self.windows]

    def read(self, partition: _Window) -> Iterator[tuple]:
        start, end = _utc(partition.start), _utc(partition.end)
        body = self.fetcher(self.base_url, request_params(start, end))
        fetched = dt.datetime.now(dt.timezone.utc)
        yield (start, end, fetched, body.decode("utf-8"))


def feed_source(fetcher: Fetcher = http_fetch) -> type[DataSource]:
    """A data source class bound to ``fetcher``; register it with
    ``spark.dataSource.register``."""

    class QuakeFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "quake_feed"

        def schema(self) -> StructType:
            return FEED_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _FeedReader(self.options, fetcher)

    return QuakeFeed


def read_feed(
    spark: SparkSession, windows: DataFrame, base_url: str, fetcher: Fetcher = http_fetch
) -> DataFrame:
    """Fetch the feed for every ``(window_start, window_end)`` of ``windows``.

    Only the window bounds pass through the driver (to plan one partition per
    window); responses are fetched and stay on the executors."""
    spark.dataSource.register(feed_source(fetcher))
    bounds = [
        [r["window_start"].isoformat(), r["window_end"].isoformat()]
        for r in windows.select("window_start", "window_end").distinct().collect()
    ]
    return (
        spark.read.format("quake_feed")
        .option("windows", json.dumps(bounds))
        .option("base_url", base_url)
        .load()
    )
