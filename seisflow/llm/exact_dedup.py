"""Exact duplicates by sorting whole texts.

Spark samples splitters and range-partitions the normalised texts; an external
sort within each partition then puts equal texts next to each other, where
whole texts are compared. Splitters are drawn from the first characters only,
which keeps the sample that reaches the driver small; the sort goes on through
the whole text.

One text can make up a large part of all rows. The sort key therefore ends in
a salt taken from the row's id, which spreads the copies of a text over many
partitions. Each run of copies is reduced to its best row and its size before
the runs of one text are brought together by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import stored

#: Parts that the copies of one text are spread over.
SALTS = 64
#: Characters that partition boundaries are drawn from.
LEAD_CHARS = 32
_WHITE_SPACE = r"[\x20\x09-\x0D]"


def exact_duplicates(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``documents`` with the group of equal texts it is in.

    Texts are equal when they are identical without spaces, tabs and line
    breaks; null text is empty. Of equal texts the one with the most code
    points stays, then the one with the smallest ``doc_id`` (null ids last).
    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat the id that stays are all marked kept.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        F.length(text).alias("chars"),
        F.regexp_replace(text, _WHITE_SPACE, "").alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    ).withColumn("lead", F.left("content", F.lit(LEAD_CHARS)))
    rows = rows.repartitionByRange("lead", "salt")
    run = Window.partitionBy("lead", "salt", "content")
    best_first = run.orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))
    rows = stored(
        rows.select(
            "doc_id",
            "chars",
            "salt",
            F.sha2(F.col("content"), 256).alias("text_sha256"),
            F.row_number().over(best_first).alias("place"),
            F.count("*").over(run).alias("copies"),
        ),
        "exact-dedup-runs",
    )
    runs = rows.where("place = 1")
    rank = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id")
    groups = runs.groupBy("text_sha256").agg(
        F.min(rank)["doc_id"].alias("keep_id"), F.sum("copies").alias("group_size")
    )
    found = runs.select("text_sha256", "salt").join(groups, "text_sha256")
    return rows.join(found, ["text_sha256", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
