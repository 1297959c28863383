"""The ingest and refresh jobs over a warehouse folder.

A warehouse is one folder holding the fact table, the two summary tables, the
quarantine of rejected feed rows, the per-landing validation reports and the
staging area. Every step writes a table before the next one reads it, so a
lost executor only recomputes the step it was in, and every step is safe to
rerun: staging is overwritten, the merge appends only keys not yet stored,
and summary days are recomputed from the fact table.

Ingest of one batch (any number of landings and windows):

1. *stage*: one scan of the batch classifies each row, geocodes the clean ones
   with the broadcast boundary index, and writes clean and rejected rows to
   the staging table (partitioned by status);
2. *quarantine* rejected rows and *validate* each landing of clean rows; a
   landing with a null required value fails whole and is reported;
3. *merge*: clean rows of passed landings whose key is not stored are
   appended to the fact table, which is read only for the days the batch
   touches;
4. *refresh*: the daily summary's touched days are recomputed and the
   magnitude summary is rebuilt.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow import schemas
from seisflow.functions.timefmt import utc_date
from seisflow.operators.clean import classify_features, validate_landings, with_landing
from seisflow.operators.geocode import UNKNOWN_COUNTRY, BoundaryIndex, assign_country
from seisflow.operators.merge import rows_to_insert
from seisflow.operators.summaries import (
    DAILY_KEY,
    after_high_water,
    check_unique_daily_keys,
    daily_rollup,
    daily_summary,
    high_water_mark,
    magnitude_from_rollup,
    magnitude_summary,
    reconcile_days,
)
from seisflow.schemas import CLEAN_COLUMNS, DAILY_SUMMARY_COLUMNS, FACT_COLUMNS
from seisflow.session import spread_over_cores
from seisflow.sources.documents import (
    as_feed_features,
    document_features,
    failed_documents,
    parse_documents,
)
from seisflow.sources.store import (
    DailySummaryTable,
    FactStore,
    MagnitudeSummaryTable,
    drop_table,
    join_path,
)

log = logging.getLogger(__name__)

# A landing of flattened feed rows: one window fetched on one UTC day.
FEATURE_LANDING = ["window_start", "window_end", "fetch_date"]
# A landing of raw documents: each document on its own.
DOCUMENT_LANDING = ["doc_id"]

QUARANTINE = T.StructType(
    schemas.FEATURES.fields
    + [T.StructField("reject_reason", T.StringType()), T.StructField("run_tag", T.StringType())]
)

CLEAN = "clean"
REJECTED = "rejected"


@dataclass
class IngestReport:
    """What one ingest run did."""

    run_tag: str
    touched_days: list[dt.date] = field(default_factory=list)
    failed_landings: int = 0
    landings_path: str = ""
    quarantine_path: str = ""


class Warehouse:
    """The tables of one warehouse folder. ``base`` names a stored fact table
    that this one continues without copying it."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.facts = FactStore(spark, join_path(root, "facts"), base)
        self.daily = DailySummaryTable(spark, join_path(root, "daily_summary"))
        self.magnitude = MagnitudeSummaryTable(spark, join_path(root, "magnitude_summary"))
        self.quarantine_path = join_path(root, "quarantine")
        self.landings_path = join_path(root, "landing_reports")
        self.failed_documents_path = join_path(root, "failed_documents")
        self.landing_path = join_path(root, "raw_landing")
        self.staging_root = join_path(root, "staging")

    # -- ingest -----------------------------------------------------------

    def stage(self, features: DataFrame, index: BoundaryIndex, path: str) -> DataFrame:
        """Classify and geocode a batch in one pass and write it to ``path``."""
        classified = with_landing(classify_features(spread_over_cores(features)))
        clean = F.col("reject_reason").isNull()
        keyed = classified.withColumn("_glon", F.when(clean, F.col("lon"))).withColumn(
            "_glat", F.when(clean, F.col("lat"))
        )
        located = index.nearest(keyed, "_glon", "_glat")
        extra = [c for c in features.columns if c in ("doc_id",)]
        staged = located.select(
            *CLEAN_COLUMNS,
            "fetch_date",
            *extra,
            F.when(clean, F.coalesce(F.nullif("country", F.lit("")), F.lit(UNKNOWN_COUNTRY))).alias("country"),
            F.when(clean, F.col("continent")).alias("continent"),
            F.when(~clean, F.col("feature_id")).alias("feature_id"),
            F.when(~clean, F.col("geometry")).alias("geometry"),
            F.when(~clean, F.col("properties")).alias("properties"),
            "reject_reason",
            F.when(clean, F.lit(CLEAN)).otherwise(F.lit(REJECTED)).alias("status"),
        )
        staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "status"
        ).parquet(path)
        # Read back with the written schema: an empty batch leaves no files.
        return self.spark.read.schema(staged.schema).parquet(path)

    def ingest(
        self,
        features: DataFrame,
        index: BoundaryIndex,
        landing: list[str] = FEATURE_LANDING,
        run_tag: str | None = None,
    ) -> IngestReport:
        """Clean, validate, geocode and merge one batch; see the module doc."""
        tag = run_tag or uuid.uuid4().hex[:12]
        report = IngestReport(run_tag=tag)
        staged = self.stage(features, index, join_path(self.staging_root, tag))
        clean = staged.where(F.col("status") == CLEAN)

        rejected = staged.where(F.col("status") == REJECTED).select(
            "feature_id", "window_start", "window_end", "fetched_at", "geometry", "properties",
            "reject_reason", F.lit(tag).alias("run_tag"),
        )
        report.quarantine_path = self.quarantine_path
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_tag"
        ).parquet(self.quarantine_path)

        landings = validate_landings(clean, landing)
        report.landings_path = join_path(self.landings_path, tag)
        landings.write.mode("overwrite").parquet(report.landings_path)
        landings = self.spark.read.schema(landings.schema).parquet(report.landings_path)
        report.failed_landings = landings.where(~F.col("passed")).count()
        if report.failed_landings:
            log.warning("%d landing(s) failed validation; see %s", report.failed_landings, report.landings_path)

        passed = landings.where(F.col("passed")).select(*landing)
        source = clean.join(passed, landing, "left_semi")
        report.touched_days = sorted(
            r["d"] for r in source.select(utc_date(F.col("time")).alias("d")).distinct().collect()
        )
        if not report.touched_days:
            drop_table(self.spark, join_path(self.staging_root, tag))
            return report
        if self.facts.exists():
            target = self.facts.read_days(report.touched_days)
            added = rows_to_insert(source, target, landing)
        else:
            added = rows_to_insert(source, self.spark.createDataFrame([], source.schema), landing)
        added = added.select(
            "earthquake_id",
            F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat")).alias("position"),
            "depth", "magnitude", "time", "alert", "significance", "country", "continent",
        )
        self.facts.append(added)
        drop_table(self.spark, join_path(self.staging_root, tag))
        return report

    def ingest_documents(self, docs: DataFrame, index: BoundaryIndex, run_tag: str | None = None) -> IngestReport:
        """Parse raw feed documents, report the ones that do not parse, and
        merge the features of the rest; each document is a landing of its own."""
        tag = run_tag or uuid.uuid4().hex[:12]
        parsed = parse_documents(docs)
        path = join_path(self.staging_root, f"{tag}-parsed")
        parsed.write.mode("overwrite").parquet(path)
        parsed = self.spark.read.schema(parsed.schema).parquet(path)
        failed = failed_documents(parsed).withColumn("run_tag", F.lit(tag))
        failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_tag"
        ).parquet(self.failed_documents_path)
        report = self.ingest(as_feed_features(document_features(parsed)), index, DOCUMENT_LANDING, tag)
        drop_table(self.spark, path)
        return report

    # -- refresh ----------------------------------------------------------

    def daily_is_empty(self) -> bool:
        return not self.daily.exists() or self.daily.read().limit(1).count() == 0

    def refresh_daily(self, touched_days: list[dt.date] | None) -> None:
        """Recompute the touched days (all days when the summary is empty or
        ``touched_days`` is None) from the fact table."""
        if touched_days is None or self.daily_is_empty():
            self.daily.write_all(daily_rollup(self.facts.read()))
            return
        if not touched_days:
            return
        self.daily.replace_days(daily_rollup(self.facts.read_days(touched_days)))

    def refresh_daily_high_water(self) -> None:
        """The high-water-mark refresh: aggregate fact rows strictly after the
        latest summarised day and upsert them on (day_ts, country). Fails,
        writing nothing, when the delta has two rows for one key."""
        if self.daily_is_empty():
            self.refresh_daily(None)
            return
        target = self.daily.read_rollup().select(*DAILY_SUMMARY_COLUMNS)
        mark = high_water_mark(target)
        recent = self.facts.read().where(F.col("event_date") >= F.lit(mark.date()))
        delta = daily_summary(after_high_water(recent, mark))
        check_unique_daily_keys(delta)
        days = sorted(r["d"] for r in delta.select(F.to_date("day_ts").alias("d")).distinct().collect())
        if not days:
            return
        kept = target.where(F.to_date("day_ts").isin(days)).join(
            delta.select(*DAILY_KEY), DAILY_KEY, "left_anti"
        )
        self.daily.replace_days(kept.unionByName(delta))
        self.daily.mark_gaps()

    def refresh_summaries(self) -> None:
        """Weekly refresh without knowing which days changed: days whose
        summary count differs from the fact table are recomputed (sound
        because the fact table is insert-only), then the magnitude summary is
        rebuilt. With nothing new, neither table changes."""
        if self.daily_is_empty():
            self.refresh_daily(None)
        else:
            stale = reconcile_days(self.facts.read(), self.daily.read())
            days = sorted(r["d"] for r in stale.select(F.to_date("day_ts").alias("d")).collect())
            self.refresh_daily(days)
        self.refresh_magnitude(daily_is_current=True)

    def refresh_magnitude(self, daily_is_current: bool = False) -> None:
        """Rebuild the magnitude summary.

        With ``daily_is_current``, every fact is in the daily summary, as after
        :meth:`refresh_daily` for all days touched since. The summary is then the
        sum of the class counts stored there, and no fact is read. Otherwise, or
        when a high-water-mark refresh left days that lack late events, three
        columns of the fact table are read."""
        if daily_is_current and not self.daily_is_empty() and not self.daily.has_gaps():
            self.magnitude.write(magnitude_from_rollup(self.daily.read_rollup()))
        else:
            self.magnitude.write(magnitude_summary(self.facts.read()))

    # -- re-geocoding -----------------------------------------------------

    @staticmethod
    def _regeocoded(facts: DataFrame, index: BoundaryIndex) -> DataFrame:
        """Stored rows with country and continent assigned again, the stored
        values kept as ``old_country`` / ``old_continent``, and ``changed``."""
        located = assign_country(
            facts.withColumnRenamed("country", "old_country")
            .withColumnRenamed("continent", "old_continent")
            .withColumn("lon", F.col("position.lon"))
            .withColumn("lat", F.col("position.lat")),
            index,
        ).drop("lon", "lat")
        return located.withColumn(
            "changed",
            ~(
                F.col("country").eqNullSafe(F.col("old_country"))
                & F.col("continent").eqNullSafe(F.col("old_continent"))
            ),
        )

    def regeocode(self, index: BoundaryIndex) -> DataFrame:
        """Assign every stored event its country again with ``index``, rewrite
        the day partitions where an assignment changed, and return every
        stored row with its old and new values and ``changed``. Summaries that
        exist are brought in line for those days.

        The assignment runs once: its rows are stored, and the changed days
        and the result are both read from there."""
        path = join_path(self.root, "regeocoded", uuid.uuid4().hex[:12])
        flagged = self._regeocoded(self.facts.read(), index)
        flagged.write.parquet(path)
        redone = self.spark.read.schema(flagged.schema).parquet(path)
        days = sorted(
            r["event_date"] for r in redone.where("changed").select("event_date").distinct().collect()
        )
        if days:
            self.facts.replace_days(redone.where(F.col("event_date").isin(days)).select(*FACT_COLUMNS))
            if not self.daily_is_empty():
                self.refresh_daily(days)
                self.refresh_magnitude()
        return redone.select(*FACT_COLUMNS, "old_country", "old_continent", "changed")

    def seed_facts(self, facts: DataFrame) -> None:
        """Load an existing fact table export as this warehouse's fact table."""
        self.facts.write_all(facts.select(*FACT_COLUMNS))

    def read_facts(self) -> DataFrame:
        return self.facts.read()

    def read_quarantine(self) -> DataFrame:
        """Rejected feed rows of every run, with reason and run tag."""
        return self.spark.read.schema(QUARANTINE).parquet(self.quarantine_path)
