"""Helpers the text operators share: stored steps and label samples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor repeats one step, and gives later
    steps real size statistics.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(column: str, folds: int):
    """Stable fold number of an id: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    folds: int,
    held_out_fold: int,
    rows_per_class: int,
) -> DataFrame:
    """Texts of a bounded sample of labelled documents: ``doc_id, text, label``.

    Rows in the held-out fold are never read. Of each class the
    ``rows_per_class`` rows with the smallest id hash are taken, so the sample
    is the same on every run and the label side of the join has a fixed size
    bound, which makes it safe to broadcast: texts are never shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & (fold_of("doc_id", folds) != held_out_fold)
    )
    chosen = None
    for value in (0, 1):
        part = (
            known.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows_per_class)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def unused_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, lengthened until no column has that name (case ignored)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
