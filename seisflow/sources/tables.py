"""Readers for the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seisflow import schemas

_SCHEMAS = {
    "quake_features": schemas.FEATURES,
    "feed_documents": schemas.DOCUMENTS,
    "fetch_runs": schemas.FETCH_RUNS,
    "country_shapes": schemas.BOUNDARIES,
    "quake_history": schemas.FACT,
    "feed_responses": schemas.FEED_RESPONSES,
    "country_boundary_archives": schemas.BOUNDARY_ARCHIVES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_features")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_documents")


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_shapes")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_history")


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def boundary_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_boundary_archives")
