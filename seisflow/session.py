"""Session settings and the shared folder that jobs write their tables into.

Every job calls :func:`configure` first. Event times are stored in UTC and all
day buckets are UTC days, so the session time zone is pinned to UTC before any
expression is analysed.

Jobs that store tables (fact table, summaries, quarantine, landings) write them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a written table survives the loss of any executor
and cuts the lineage of long plans. Only a local session with no such setting
gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and turn on adaptive execution (runtime skew splitting and
    size-checked broadcast conversion) for the session."""
    settings = dict(_SESSION_SETTINGS)
    if _is_local(spark):
        # One machine: listing partition folders in the driver beats
        # launching a listing job. Clusters keep their parallel listing.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "100000"
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write into, read from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh scratch folder, which is
    then registered as its checkpoint folder. A cluster session without it is
    an error: a machine-local folder would not survive an executor loss.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="seisflow-")
    spark.sparkContext.setCheckpointDir(path)
    return _checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "seisflow", f"{job}-{uuid.uuid4().hex[:12]}")


def spread_over_cores(df, max_factor: int = 16):
    """Redistribute a scanned DataFrame round-robin over more cores when it
    has fewer partitions than there are cores.

    A small Parquet file with one row group scans as a single task; before a
    CPU-heavy per-row step (such as geocoding) the rows are spread so more
    cores work, at most ``max_factor`` tasks per scanned partition so a small
    input on a large cluster does not become thousands of tiny tasks. Large
    inputs already scan as many partitions and pass through unchanged. Meant
    for plans without a shuffle, whose partition count is known without
    running anything.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        scanned = max(df.rdd.getNumPartitions(), 1)
    except Exception:
        # Sessions without a local context (remote clients) keep the plan as is.
        return df
    target = min(cores, scanned * max_factor)
    if scanned < target:
        return df.repartition(target)
    return df
