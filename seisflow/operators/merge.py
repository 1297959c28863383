"""Insert-only merge of geocoded feed rows into the stored fact table.

The merge key is ``(earthquake_id, time)``. A key already stored inserts
nothing: the first stored version wins, a revised magnitude is ignored, and a
revised time is a new key. For a new key, the landing holding its earliest
fetched row (smallest ``fetched_at``, then ``window_start``) supplies it, and
every row of the key in that landing is inserted, so exact repeats within one
landing are all kept. This equals merging the landings one at a time in
fetch order.

On Spark this is two aggregations and joins, with no per-key window: the
earliest landing per key is a ``min`` with partial aggregation, stored keys are
de-duplicated the same way, and the final join back to the source rows is a
plain equi-join, which adaptive execution splits if one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.operators.clean import LANDING_COLUMNS, with_landing
from seisflow.schemas import FACT_COLUMNS

MERGE_KEY = ["earthquake_id", "time"]


def stored_keys(target: DataFrame) -> DataFrame:
    """Distinct merge keys of the target, de-duplicated map-side first."""
    return target.select(*MERGE_KEY).dropDuplicates(MERGE_KEY)


def rows_to_insert(
    source: DataFrame, target: DataFrame, landing: list[str] = LANDING_COLUMNS
) -> DataFrame:
    """Source rows the insert-only merge adds, in the source's layout.

    ``source`` must carry the merge key, ``fetched_at``, ``window_start`` and
    the ``landing`` columns (``fetch_date`` is derived when missing).
    ``target`` may be pruned to the days the source touches: time is part of
    the key, so no matching row lives on another day.
    """
    src = source if "fetch_date" in source.columns else with_landing(source)
    first = src.groupBy(*MERGE_KEY).agg(
        F.min(
            F.struct(
                F.col("fetched_at").alias("_t"),
                F.col("window_start").alias("_ws"),
                *[F.col(c).alias(f"_l{i}") for i, c in enumerate(landing)],
            )
        ).alias("_first")
    )
    new_keys = first.join(stored_keys(target), MERGE_KEY, "left_anti")
    same_landing = None
    for i, c in enumerate(landing):
        cond = F.col(c) == F.col(f"_first._l{i}")
        same_landing = cond if same_landing is None else same_landing & cond
    picked = src.join(new_keys, MERGE_KEY, "inner").where(same_landing)
    return picked.drop("_first")


def merge_insert_new(source: DataFrame, target: DataFrame) -> DataFrame:
    """The fact table after the merge: target rows unchanged plus new rows."""
    added = rows_to_insert(source, target).select(*FACT_COLUMNS)
    return target.select(*FACT_COLUMNS).unionByName(added)
