"""Prepares a text corpus for training: filter, remove duplicates, pack.

Each stage takes the session, the documents its predecessor kept and the
folder with the tables, and returns a DataFrame. Between stages the documents
are written as Parquet and read again, so a lost executor repeats one stage at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm import exact_dedup, near_dedup, packing, quality, toxicity
from seisflow.llm.common import stored, unused_name
from seisflow.llm.queries import THRESHOLD
from seisflow.session import configure


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit(docs, configure(spark).read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, docs) < THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit(docs, configure(spark).read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, docs) >= THRESHOLD)


def _one_of_each(
    docs: DataFrame, groups: Callable[[DataFrame], DataFrame], group: str, *rank: Column
) -> DataFrame:
    """The first row by ``rank`` of every group that ``groups`` finds.

    Ids can be missing or repeated, so rows are told apart by a key of their
    own. It is stored with them, as a second reading could number them anew.
    """
    key = unused_name(docs.columns, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    found = groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
    ranked = keyed.select(F.col(key).alias("row"), F.struct(*rank, F.col(key).alias("row")).alias("rank"))
    first = found.join(ranked, "row").groupBy("group").agg(F.min("rank")["row"].alias(key))
    return keyed.join(first.select(key), key, "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts: the longest, then the smallest id."""
    configure(spark)
    chars = F.length(F.coalesce("text", F.lit("")))
    rank = -chars, F.col("doc_id").isNull(), F.col("doc_id")
    return _one_of_each(docs, exact_dedup.exact_duplicates, "text_sha256", *rank)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near-duplicates: one without id, else the smallest id."""
    configure(spark)
    return _one_of_each(docs, near_dedup.near_duplicates, "class_id", F.col("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of sequences of 2048 tokens."""
    configure(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = configure(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
