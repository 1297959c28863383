"""Stored tables: the day-partitioned fact table and the summary tables.

Parquet has no MERGE, so tables are kept correct by construction:

* the fact table is append-only and partitioned by ``event_date`` (UTC date of
  the event time); new rows are appended after an anti-join against the days
  they fall on, so a rerun appends nothing;
* the daily summary is partitioned by ``event_date`` as well, and days are
  replaced with dynamic partition overwrite, leaving other days untouched;
* the magnitude summary is small and rewritten whole.

Within a day, fact rows are sorted by id, continent and country, so Parquet
min/max statistics can skip row groups. The write is range-partitioned on
(event_date, earthquake_id) rather than hash-partitioned on the day, so one
very busy day is split over several tasks and files instead of landing in one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow import schemas
from seisflow.functions.timefmt import utc_date

FACT_WITH_DATE = T.StructType(schemas.FACT.fields + [T.StructField("event_date", T.DateType())])
DAILY_WITH_DATE = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("day_ts", T.TimestampType()),
        T.StructField("earthquakes_count", T.LongType()),
        T.StructField("avg_magnitude", T.DoubleType()),
        T.StructField("avg_depth", T.DoubleType()),
        T.StructField("avg_significance", T.DoubleType()),
        *[T.StructField(f"n_{name}", T.LongType()) for name in ("minor", "light", "moderate", "strong", "major", "great")],
        T.StructField("event_date", T.DateType()),
    ]
)
MAGNITUDE_SUMMARY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("magnitude_category", T.StringType()),
        T.StructField("earthquake_count", T.LongType()),
    ]
)
CLUSTER_COLUMNS = ["earthquake_id", "continent", "country"]


def with_event_date(facts: DataFrame) -> DataFrame:
    return facts.withColumn("event_date", utc_date(F.col("time")))


def _file(spark: SparkSession, path: str):
    """``path`` for Hadoop, and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file(spark, path)
    return fs.exists(hpath)


def _child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (one listing call, names only)."""
    hpath, fs = _file(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()]


def layout_facts(facts: DataFrame) -> DataFrame:
    """Fact rows with ``event_date``, range-partitioned by day and id and
    sorted within each task by day, id, continent and country.

    The last range column is a hash of the row, so an id with a large share of
    all rows is spread over several tasks."""
    dated = facts.select(*schemas.FACT_COLUMNS).transform(with_event_date)
    return dated.repartitionByRange(
        "event_date", "earthquake_id", F.xxhash64(*schemas.FACT_COLUMNS)
    ).sortWithinPartitions(
        "event_date", *CLUSTER_COLUMNS
    )


class FactStore:
    """The append-only fact table at ``path``.

    With ``base``, the table starts with the rows stored there: they are read
    together with the rows at ``path`` and never copied or changed."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    def _parts(self) -> list[str]:
        return [p for p in (self.base, self.path) if p and table_exists(self.spark, p)]

    def exists(self) -> bool:
        return bool(self._parts())

    def write_all(self, facts: DataFrame) -> None:
        """Replace the whole table with ``facts`` (initial load)."""
        self.base = None
        layout_facts(facts).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("event_date").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append new rows; existing files are never rewritten."""
        layout_facts(rows).write.mode("append").partitionBy("event_date").parquet(self.path)

    def replace_days(self, rows: DataFrame) -> None:
        """Rewrite the day partitions present in ``rows`` with ``rows``; other
        days are left as they are."""
        if self.base:
            raise ValueError("stored days cannot be replaced in a table that shares its first rows")
        layout_facts(rows).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("event_date").parquet(self.path)

    def _union(self, parts: list[DataFrame]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], FACT_WITH_DATE)
        return reduce(DataFrame.unionByName, parts)

    def read(self) -> DataFrame:
        return self._union([self.spark.read.schema(FACT_WITH_DATE).parquet(p) for p in self._parts()])

    def read_days(self, days: list[dt.date]) -> DataFrame:
        """Rows of the given days only.

        Only the folders of those days are listed and read, so the cost does
        not grow with the number of days stored; the partition filter is kept
        as well."""
        wanted = {f"event_date={d.isoformat()}" for d in days}
        found = []
        for part in self._parts():
            present = [p for p in _child_dirs(self.spark, part) if p.rsplit("/", 1)[-1] in wanted]
            if present:
                reader = self.spark.read.schema(FACT_WITH_DATE).option("basePath", part)
                found.append(reader.parquet(*present).where(F.col("event_date").isin(days)))
        return self._union(found)


class DailySummaryTable:
    """The daily country summary at ``path``, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def mark_gaps(self) -> None:
        """Note that days may lack events or class counts, until all days are
        written anew. The note lies in the table's folder, where readers skip it."""
        path, fs = _file(self.spark, join_path(self.path, "_has_gaps"))
        fs.create(path, True).close()

    def has_gaps(self) -> bool:
        return table_exists(self.spark, join_path(self.path, "_has_gaps"))

    def read_rollup(self) -> DataFrame:
        """Stored rows with their per-class counts (null where unknown)."""
        if not self.exists():
            return self.spark.createDataFrame([], DAILY_WITH_DATE).drop("event_date")
        return self.spark.read.schema(DAILY_WITH_DATE).parquet(self.path).drop("event_date")

    def read(self) -> DataFrame:
        """The daily summary."""
        return self.read_rollup().select(*schemas.DAILY_SUMMARY_COLUMNS)

    def write_all(self, summary: DataFrame) -> None:
        self._dated(summary).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("event_date").parquet(self.path)

    def replace_days(self, summary_of_days: DataFrame) -> None:
        """Overwrite only the day partitions present in ``summary_of_days``."""
        self._dated(summary_of_days).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("event_date").parquet(self.path)

    @staticmethod
    def _dated(summary: DataFrame) -> DataFrame:
        """Rows in the stored layout; class counts missing from ``summary``
        are stored as null (unknown)."""
        stored = [f.name for f in DAILY_WITH_DATE.fields if f.name != "event_date"]
        cols = [
            F.col(c) if c in summary.columns else F.lit(None).cast("long").alias(c) for c in stored
        ]
        return summary.select(*cols).withColumn("event_date", F.to_date("day_ts")).repartition("event_date")


class MagnitudeSummaryTable:
    """The magnitude-class summary at ``path``, rewritten whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, summary: DataFrame) -> None:
        summary.select(*schemas.MAGNITUDE_SUMMARY_COLUMNS).repartition(1).write.mode(
            "overwrite"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MAGNITUDE_SUMMARY).parquet(self.path)


def input_version(spark: SparkSession, path: str) -> str:
    """A short text that changes when the files under ``path`` do."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    stamps = []
    while files.hasNext():
        f = files.next()
        stamps.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(stamps)).encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The path of the table in ``folder``; ``write(path)`` makes it if needed.

    Each attempt writes to a path of its own and only complete ones count, so
    a stopped run leaves nothing that is read later, and of two runs at the
    same time both end with the same table."""

    def complete() -> list[str]:
        return sorted(p for p in _child_dirs(spark, folder) if table_exists(spark, join_path(p, "_SUCCESS")))

    if not complete():
        write(join_path(folder, uuid.uuid4().hex[:12]))
    return complete()[0]


def drop_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the running job wrote."""
    hpath, fs = _file(spark, path)
    fs.delete(hpath, True)


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
