"""Physical plans: pruned day reads, pushed filters, no Python in the hot path,
and correct whole results when one key holds a third of the rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from seisflow.operators.history_reports import scan_days
from seisflow.operators.merge import rows_to_insert
from seisflow.plans import reports
from seisflow.plans.warehouse import Warehouse
from seisflow.sources import tables
from tests.helpers import fact, facts_df, ts


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_reads_are_pruned(spark, tmp_path):
    rows = [fact(f"e{d}", ts(2024, 1, d, 12), 3.0) for d in range(1, 11)]
    wh = Warehouse(spark, str(tmp_path / "facts"))
    wh.seed_facts(facts_df(spark, rows))
    days = wh.facts.read_days([dt.date(2024, 1, 3), dt.date(2024, 1, 4)])
    plan = _plan(days)
    assert "PartitionFilters: [event_date" in plan
    assert days.inputFiles() and all(
        "event_date=2024-01-03" in f or "event_date=2024-01-04" in f for f in days.inputFiles()
    )
    scanned = scan_days(wh.read_facts(), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 7))
    assert "PartitionFilters" in _plan(scanned) and "event_date" in _plan(scanned)
    assert scanned.count() == 2


def test_report_scans_push_filters_and_prune_columns(spark, data_root):
    df = reports.country_daily_summary(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country)]" in plan
    assert "ReadSchema: struct<depth:double,magnitude:double,time:timestamp,significance:bigint,country:string,continent:string>" in plan


def test_geocoding_job_has_no_python(spark, data_root):
    from seisflow.plans import jobs

    plan = _plan(jobs.geocode_events(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hot_key_merge_is_whole(spark):
    # One key holds a third of the source rows; every copy in its first
    # landing is inserted and nothing is dropped or capped.
    ws = ts(2024, 2, 1)
    hot = [("hot", ts(2024, 2, 1, 5), 4.0, ws, ws + dt.timedelta(days=1), ts(2024, 2, 2, 1))] * 600
    late = [("hot", ts(2024, 2, 1, 5), 4.5, ws, ws + dt.timedelta(days=1), ts(2024, 2, 9, 1))] * 300
    cold = [
        (f"k{i}", ts(2024, 2, 1, 6), 3.0, ws, ws + dt.timedelta(days=1), ts(2024, 2, 2, 1)) for i in range(1800)
    ]
    schema = (
        "earthquake_id string, time timestamp, magnitude double, window_start timestamp, "
        "window_end timestamp, fetched_at timestamp"
    )
    source = spark.createDataFrame(hot + late + cold, schema).repartition(8)
    target = spark.createDataFrame([("k0", ts(2024, 2, 1, 6), 3.0, ws, ws, ws)], schema)
    added = rows_to_insert(source, target)
    counts = {r.earthquake_id: r.n for r in added.groupBy("earthquake_id").agg(F.count("*").alias("n")).collect()}
    assert counts["hot"] == 600
    assert "k0" not in counts and len(counts) == 1800
    assert added.where(F.col("earthquake_id") == "hot").agg(F.max("magnitude")).first()[0] == 4.0
    assert "Window" not in _plan(added)


def test_history_table_reads_declared_schema(spark, data_root):
    df = tables.history(spark, os.path.join(data_root, "odd"))
    assert [f.name for f in df.schema.fields][:3] == ["earthquake_id", "position", "depth"]


def test_fact_files_are_sorted_within_each_day(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    wh = Warehouse(spark, str(tmp_path / "sorted"))
    wh.seed_facts(tables.history(spark, os.path.join(data_root, "odd")))
    files = wh.read_facts().inputFiles()
    assert files
    for f in files:
        assert "/event_date=" in f
        t = pq.read_table(f.replace("file://", ""), columns=["earthquake_id", "continent", "country"])
        keys = [
            tuple("" if v is None else v for v in row)
            for row in zip(*(t.column(c).to_pylist() for c in ["earthquake_id", "continent", "country"]))
        ]
        assert keys == sorted(keys), f
