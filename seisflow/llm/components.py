"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``id, component``.

    ``links`` has two long columns ``a`` and ``b``; direction and repeats do
    not matter. A pass links every node's larger neighbours, and then its
    smaller ones, to the smallest node among them and itself. That keeps what is
    connected, and shortens a chain to a fraction of its length, so the number
    of passes grows with the logarithm of the longest chain; in the end every
    node is linked to the smallest one of its component only. Each pass is
    stored; nothing is collected but whether it changed anything.
    """
    edges = stored(_downward(links.select("a", "b")), "links")
    while True:
        # Larger neighbours go to the smallest node around.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = stored(_downward(outward), "links")
        # A node and its smaller neighbours go to the smallest of them.
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a")
        inward = inward.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = stored(_downward(inward), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            found = after.toDF("id", "component")
            return found.union(found.select("component", "component").distinct())
        edges = after


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
