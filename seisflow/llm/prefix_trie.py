"""Prefix trie of conversations, without sending every prefix over the network.

Conversations that begin with the same turns share the nodes of those turns.
Most prefixes belong to one conversation only. A count-min sketch finds them:
it counts the digests of all prefixes in small tables, where different digests
can meet. An estimate is therefore never too low, and an estimate of one proves
that no other conversation has the prefix. The nodes of such tails are written
where they are. Only prefixes that may be shared are shuffled and counted
exactly, so a full table costs time but never a wrong result.

Every node belongs to its smallest member, and the nodes that belong to one
conversation are a chain down to its end. Totals over a subtree are then sums
over conversations: each leaf, child or chain is counted once at every prefix
of the conversation that it belongs to. So nothing walks the trie level by level.

A conversation can have more turns than a task should hold. Places of turns and
digests of prefixes are running totals over rows in global order, which a task
computes for its range and corrects by what came before it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import stored

#: Tables of the sketch, and the largest size of one. Up to it they have eight
#: counters for every prefix.
TABLES = 2
MOST_COUNTERS = 1 << 26
#: Counters that are merged and sent as one row.
_SLICE = 1 << 18
#: Conversation ids that are joined into one piece of text before hashing.
_IDS_JOINED = 1024
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def running_totals(rows: DataFrame, key: str, order: list[str], within: list[Column], values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its running total in its ``key``.

    Rows are dealt out in ranges of ``key`` and the ``order`` columns and, in a
    range, put in order by ``within``; a key with very many rows takes several ranges.
    """
    placed = stored(
        rows.repartitionByRange(key, *order)
        .sortWithinPartitions(key, *within)
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    totals = placed.groupBy(key, "range").agg(*(F.sum(v).alias(v) for v in values))
    split = totals.groupBy(key).agg(F.count("*").alias("ranges")).where("ranges > 1").select(key)
    before = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # A range continues at most one key, so there are no more rows than ranges.
    carried = totals.join(split, key).select(key, "range", *(F.sum(v).over(before).alias(f"{v}_before") for v in values))
    here = Window.partitionBy("range", key).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({v: F.sum(v).over(here) for v in values})
    return (
        summed.join(F.broadcast(carried), [key, "range"], "left")
        .withColumns({v: F.col(v) + F.coalesce(f"{v}_before", F.lit(0)) for v in values})
        .drop("at", "range", *(f"{v}_before" for v in values))
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of every turn, places counted from 1.

    Turns are in order of ``turn``, null first; equal ones by role and text.
    Null role and text become empty. Rows without ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).cast("long").alias("place"),
    )
    order = ["numbered", "turn", "role", "text_start"]
    turns = turns.withColumn("text_start", F.substring("text", 1, 64))
    within = [F.col(c) for c in ("numbered", "turn", "role", "text")]
    return running_totals(turns, "conv_id", order, within, ["place"]).select("conv_id", "place", "role", "text")


def _words(text: str) -> Column:
    """Number of runs of characters other than white space."""
    pieces = F.split(text, r"[\x20\x09-\x0D]+")
    return F.size(F.filter(pieces, lambda p: p != "")).cast("long")


def _buckets(hashes: np.ndarray, counters: int) -> list[np.ndarray]:
    """The counter of each hash in every table."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [((mixed >> np.uint64(28 * t)) & np.uint64(counters - 1)).astype(np.int64) for t in range(TABLES)]


def count_min_sketch(hashes: DataFrame, counters: int) -> np.ndarray:
    """For each table and counter: how many values of the one long column of
    ``hashes`` fell on it; two stands for any number above one."""
    name = hashes.columns[0]
    size = min(counters, _SLICE)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((TABLES, counters), np.uint8)
        for batch in batches:
            for own, at in zip(table, _buckets(batch[name].to_numpy(), counters)):
                places, n = np.unique(at, return_counts=True)
                own[places] = np.minimum(own[places] + np.minimum(n, 2), 2)
        for number, part in enumerate(table.reshape(-1, size)):
            if part.any():
                yield pd.DataFrame({"slice": [number], "counts": [zlib.compress(part.tobytes(), 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch["slice"], batch["counts"]):
                part = np.frombuffer(zlib.decompress(data), np.uint8)
                held[number] = np.minimum(held[number] + part, 2) if number in held else part
        for number, part in held.items():
            yield pd.DataFrame({"slice": [number], "counts": [zlib.compress(part.tobytes(), 1)]})

    kind = "slice int, counts binary"
    merged = hashes.mapInPandas(count, kind).repartition("slice").mapInPandas(merge, kind).toArrow().to_pandas()
    sketch = np.zeros((TABLES * counters // size, size), np.uint8)
    for number, data in zip(merged["slice"], merged["counts"]):
        sketch[number] = np.frombuffer(zlib.decompress(data), np.uint8)
    return sketch.reshape(TABLES, counters)


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included.

    Columns: ``conv_id, depth, node`` (digest of the prefix), ``words`` of its
    last turn, ``up_to`` (words to its end), and ``length`` and ``all_words`` of
    the conversation.
    """
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    names = [f"sum_{k}" for k in range(len(halves))]
    rows = turns.select(
        "conv_id", F.col("place").alias("depth"), _words("text").alias("words"), *(h.alias(n) for n, h in zip(names, halves))
    ).withColumn("up_to", F.col("words"))
    summed = running_totals(rows, "conv_id", ["depth"], [F.col("depth")], [*names, "up_to"])
    none = F.lit(0).cast("long")
    roots = members.select("conv_id", none.alias("depth"), none.alias("words"), *(none.alias(n) for n in names), none.alias("up_to"))
    node = F.unhex(F.md5(F.concat_ws(" ", "depth", *names).cast("binary")))
    found = summed.unionByName(roots).select("conv_id", "depth", node.alias("node"), "words", "up_to")
    found = stored(found, "prefixes")
    totals = found.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max("up_to").alias("all_words"))
    return found.join(totals, "conv_id")


def _hash_of_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``node, conv_id``: ids in order, joined by commas.

    A hash takes its input in order, so one task reads the ids of a node; it gets
    them as few pieces of joined text and holds one at a time.
    """
    part = F.floor(F.col("conv_id") / _IDS_JOINED)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("node", part.alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"]):
                if node != current:
                    if sha:
                        done.append((current, sha.hexdigest()))
                    current, sha = node, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if sha:
            yield pd.DataFrame({"node": [current], "ends_sha256": [sha.hexdigest()]})

    return pieces.repartition("node").sortWithinPartitions("node", "part").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as
    :func:`numbered_turns` says; ``members`` can name further conversations, in
    its column ``conv_id``, that may have no turns. A node is a distinct sequence
    of first turns; the root is the empty one. Columns: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` at or below the node, ``saved_tokens`` (in the
    whole subtree, words that conversations after the first need not store or
    compute again) and ``ends_sha256`` of the ids of the conversations that end
    here. No conversations give no nodes.
    """
    spark = conversations.sparkSession
    turns = numbered_turns(conversations)
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
    if members is not None:
        known = known.union(members.select(F.col("conv_id").cast("long")))
    rows = stored(_prefixes(turns, known.where("conv_id is not null").distinct()), "prefixes-of-known-length")
    digest = F.xxhash64("node")
    inner = rows.where("depth > 0").select(digest.alias("digest"))
    counters = 1 << min(max(8 * inner.count(), _SLICE).bit_length(), MOST_COUNTERS.bit_length() - 1)
    sent = spark.sparkContext.broadcast(count_min_sketch(inner, counters))

    @F.pandas_udf("boolean")
    def proven_single(hashes: pd.Series) -> pd.Series:
        at = _buckets(hashes.to_numpy(), counters)
        return pd.Series(np.minimum.reduce([own[places] for own, places in zip(sent.value, at)]) == 1)

    rows = stored(rows.withColumn("single", (F.col("depth") > 0) & proven_single(digest)), "screened-prefixes")
    tails, shared = rows.where("single"), rows.where("not single")

    before = F.col("up_to") - F.col("words")
    nodes = stored(
        shared.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first(before).alias("before"),
            F.count("*").alias("n_convs"),
            F.max("length").alias("deepest"),
            F.sum(F.col("all_words") - before).alias("member_words"),
        ),
        "shared-nodes",
    )
    # The nodes of a conversation that it is the smallest member of.
    owned = tails.select("conv_id", "depth", before.alias("before"), (F.col("depth") == F.col("length")).alias("leaf"))
    owned = owned.union(nodes.select("conv_id", "depth", "before", F.col("depth") == F.col("deepest")))
    chains = stored(
        owned.groupBy("conv_id").agg(
            F.min("depth").alias("top"), F.min("before").alias("top_before"), F.max("leaf").cast("long").alias("leaf")
        ),
        "chains",
    )
    in_chains = shared.join(chains, "conv_id")
    below = in_chains.groupBy("node").agg(
        F.sum(((F.col("top") <= F.col("depth") + 1) & (F.col("length") > F.col("depth"))).cast("long")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("all_words") - F.greatest(before, "top_before")).alias("distinct_words"),
    )
    above_top = in_chains.where("depth = top - 1").select(F.col("conv_id").alias("chain"), "node")
    parents = above_top.join(nodes.select("node", F.col("conv_id").alias("parent")), "node").select(
        F.col("chain").alias("conv_id"), "parent"
    )
    tops = chains.select("conv_id", "top").join(parents, "conv_id", "left")
    ends = _hash_of_ends(shared.where("depth = length").select("node", "conv_id"))
    exact = (
        nodes.join(below, "node")
        .join(ends, "node", "left")
        .select(
            "conv_id", "depth", "n_convs", "n_children", "n_leaves",
            (F.col("member_words") - F.col("distinct_words")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
        )
    )
    one, last = F.lit(1).cast("long"), F.col("depth") == F.col("length")
    local = tails.select(
        "conv_id", "depth", one.alias("n_convs"), (~last).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_ENDS).alias("ends_sha256"),
    )
    parent = F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent"))
    return (
        exact.union(local)
        .join(tops, "conv_id")
        .select(
            "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
        )
    )
