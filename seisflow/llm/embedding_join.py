"""Similarity join of embeddings in epsilon grid order.

Vectors of length one are similar when they are close, so the join looks for
pairs within a distance ``epsilon``. The vectors are turned onto their
principal axes and sorted by the cells of a grid of that width on the leading
axes. In this order neighbours stand close together, and a block of the
sequence covers a small box. Two blocks are compared only if their boxes come
within ``epsilon`` of each other; a comparison halves its blocks again and
again and leaves out the halves that are too far apart. Skipping is exact:
boxes give a lower bound on the distance, so no pair is missed.

A block pair reports counts and one link per vector to its part of the graph,
never all pairs, so dense groups stay linear. Equal vectors are joined once
and counted with their number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import stored
from seisflow.llm.components import connected_components

SIMILARITY = 0.93
#: Vectors in a block of the sorted sequence.
BLOCK = 1024
#: Vectors the principal axes are fitted on. The axes only steer what is
#: skipped; the result is the same for any sample.
AXES_SAMPLE = 20_000
#: Axes that give the sort order, and axes that boxes are measured on.
ORDER_AXES = 4
BOX_AXES = 12
_LEAF = 128


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares within range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Orthonormal leading axes by vector length, from a bounded sample."""
    rows = vectors.orderBy(F.xxhash64("first_id"), "first_id").limit(AXES_SAMPLE).toArrow().to_pandas()
    axes = {}
    for dims, part in rows.groupby("dims"):
        x = _units(part["embedding"])
        x = x - x.mean(axis=0)
        axes[int(dims)] = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :BOX_AXES]
    return axes


def _far(a: np.ndarray, b: np.ndarray, epsilon: float) -> bool:
    """Whether the boxes around two sets of points are further apart than epsilon."""
    gap = np.maximum(np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)), 0)
    return float(gap @ gap) > (epsilon + 1e-9) ** 2


def join_intervals(
    a: slice, b: slice, vectors: np.ndarray, places: np.ndarray, similarity: float, epsilon: float
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Compare two intervals of a sorted sequence, the same one or disjoint.

    Yields the parts that hold similar pairs with their table of matches;
    ``places`` are the coordinates that boxes are measured on.
    """
    if a != b and _far(places[a], places[b], epsilon):
        return
    long = [s.stop - s.start > _LEAF for s in (a, b)]
    if not any(long):
        match = vectors[a] @ vectors[b].T >= similarity
        if match.any():
            yield a, b, match
        return
    halves = [
        (slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)) if cut else (s,)
        for s, cut in zip((a, b), long)
    ]
    for i, x in enumerate(halves[0]):
        for j, y in enumerate(halves[1]):
            if a != b or i <= j:
                yield from join_intervals(x, y, vectors, places, similarity, epsilon)


def _joined(blocks: pd.DataFrame, similarity: float, epsilon: float) -> pd.DataFrame:
    """Per vector of one or two blocks: matches found, and the smallest id it is
    connected with inside them."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x, kind) for x in blocks[name]])

    ids, copies = column("ids", np.int64), column("copies", np.int64)
    vectors = column("vectors", np.float64).reshape(len(ids), -1)
    places = column("places", np.float64).reshape(len(ids), -1)
    edge = len(blocks["ids"].iloc[0]) // 8
    parts = [slice(0, edge), slice(edge, len(ids))] if len(blocks) > 1 else [slice(0, edge)] * 2
    found = list(join_intervals(*parts, vectors, places, similarity, epsilon))
    n, nearest = np.zeros(len(ids), np.int64), ids.copy()
    for a, b, match in found:
        n[a] += match @ copies[b]
        if a != b:
            n[b] += copies[a] @ match
    last = None
    while last is None or (last != nearest).any():
        last = nearest.copy()
        for a, b, match in found:
            top = np.iinfo(np.int64).max
            nearest[a] = np.minimum(nearest[a], np.where(match, nearest[b], top).min(axis=1))
            nearest[b] = np.minimum(nearest[b], np.where(match, nearest[a][:, None], top).min(axis=0))
    return pd.DataFrame({"first_id": ids, "n": n, "near": nearest})


def similar_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector with its links to other vectors of the same label.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Two vectors are
    linked when their labels are equal and not null and their cosine, in double
    precision, is at least ``similarity``. Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor do vectors of different lengths.
    Columns: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` that links reach, itself included)
    and ``kept`` (whether that is the row's own id).
    """
    epsilon = float(np.sqrt(2 - 2 * similarity))
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    vectors = stored(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding")),
        "distinct-vectors",
    )
    axes = _principal_axes(vectors)

    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        for dims, part in embedding.groupby(embedding.map(len)):
            where = _units(part) @ _axes_of(axes, dims)[:, :ORDER_AXES]
            cell = np.floor(where / epsilon).astype(np.int32)
            for i, c in zip(part.index, cell):
                out[i] = c
        return out

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for (label, dims), part in batch.groupby(["label", "dims"]):
                for at in range(0, len(part), BLOCK):
                    own = part.iloc[at : at + BLOCK]
                    x = _units(own["embedding"])
                    places = np.ascontiguousarray(x @ _axes_of(axes, dims))
                    yield pd.DataFrame(
                        {
                            "block": [number],
                            "label": [label],
                            "dims": [dims],
                            "low": [places.min(axis=0)],
                            "high": [places.max(axis=0)],
                            "ids": [own["first_id"].to_numpy(np.int64).tobytes()],
                            "copies": [own["copies"].to_numpy(np.int64).tobytes()],
                            "vectors": [x.tobytes()],
                            "places": [places.tobytes()],
                        }
                    )
                    number += 1

    order = ["label", "dims", "cells", "first_id"]
    sequence = stored(
        vectors.withColumn("cells", cells("embedding"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(
            blocks,
            "block long, label long, dims int, low array<double>, high array<double>,"
            " ids binary, copies binary, vectors binary, places binary",
        ),
        "vector-blocks",
    )
    # Blocks can only match when they come within one grid cell on the first axis.
    box = sequence.select("block", "label", "dims", "low", "high")
    first, last = (F.floor(F.col(c)[0] / epsilon) for c in ("low", "high"))
    left = box.select("*", F.explode(F.sequence(first, last)).alias("cell"))
    right = box.select("*", F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    gap = F.expr(
        "aggregate(zip_with(zip_with(l.low, r.high, (x, y) -> x - y), zip_with(r.low, l.high, (x, y) -> x - y),"
        " (x, y) -> pow(greatest(x, y, 0D), 2)), 0D, (s, x) -> s + x)"
    )
    pairs = (
        left.alias("l")
        .join(right.alias("r"), ["label", "dims", "cell"])
        .where((F.col("l.block") <= F.col("r.block")) & (gap <= (epsilon + 1e-9) ** 2))
        .select(F.col("l.block").alias("a"), F.col("r.block").alias("b"))
        .distinct()
    )
    # Each group holds the one or two blocks of a pair, so its size is bounded.
    found = stored(
        pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
        .join(sequence.select("block", "ids", "copies", "vectors", "places"), "block")
        .groupBy("a", "b")
        .applyInPandas(
            lambda both: _joined(both, similarity, epsilon), "first_id long, n long, near long"
        ),
        "vector-links",
    )
    counts = found.groupBy("first_id").agg((F.sum("n") - 1).alias("n"))
    links = found.where("near != first_id").select(F.col("first_id").alias("a"), F.col("near").alias("b"))
    parts = connected_components(links).toDF("first_id", "component")
    groups = vectors.join(counts, "first_id").join(parts, "first_id", "left")
    own = usable.join(groups, ["label", "embedding"]).select(
        "vec_id", "n", F.coalesce("component", "first_id").alias("component")
    )
    return (
        embeddings.select("vec_id")
        .join(own, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _axes_of(axes: dict[int, np.ndarray], dims: int) -> np.ndarray:
    """Leading axes for vectors of this length; plain coordinates if none were fitted."""
    return axes[dims] if dims in axes else np.eye(dims)[:, :BOX_AXES]
