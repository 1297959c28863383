"""Near-duplicate documents by order MinHash and banded alignment.

A document is the sequence of its overlapping five-word shingles, each
labelled with how often it has occurred before. Order MinHash takes, for each
of several hash functions, the few labelled shingles with the smallest hashes
and keeps them in text order. Two texts share such a sketch only if they have
those shingles in common and in the same order, so moved passages count
against them, as in edit distance.

Texts that share a sketch are candidates. Within a group that shares one, the
texts are compared with a leader of the group. Groups that this leaves in
several classes get a few further leaders, best linked texts first. So a group
of copies takes about as many comparisons as it has texts. What is then still
unlike may only share a passage with its group. Such texts are compared if they
have a rare shingle in common: of two similar texts, the rarest shingles cannot
all be different, while a passage that many texts share is not rare. This last
step misses no pair among them. Candidates are verified on
their whole shingle sequences by an alignment confined to the band that the
required similarity allows. Exact copies are set aside before and rejoin
their class at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import stored
from seisflow.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Hash functions, and shingles taken for each. Texts at the similarity limit
#: share one given sketch with probability 0.8**6 = 0.26 and at least one of
#: the 28 with probability 0.9998.
SKETCHES = 28
TAKEN = 6
#: Texts with up to this many shingles get further sketches, of this many
#: shingles each, by which all similar ones among them meet.
SHORT = 16
SHORT_TAKEN = 3
#: Ids of candidates are sent to all executors up to this number (64 MiB), so
#: that only the texts of candidates are moved; beyond it the texts are joined.
BROADCAST_IDS = 1 << 23

#: Further leaders of a group whose texts the first one leaves in several classes.
MORE_LEADERS = 4

_WORD = re.compile(r"\w+")
#: Words whose hashes a task remembers, and texts after which it looks.
_WORDS_REMEMBERED = 200_000
_TEXTS = 500
_ODD = np.random.default_rng(7).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(29)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return _mixed(out)


def _occurrence_labelled(items: np.ndarray) -> np.ndarray:
    """The items hashed with how often each has occurred before."""
    order = np.argsort(items, kind="stable")
    ordered = items[order]
    new = np.ones(len(items), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return items
    at = np.arange(len(items))
    earlier = np.empty(len(items), np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(earlier > 0, _mixed(items + earlier * _ODD[-1]), items)


def order_sketches(items: np.ndarray, sketches: int = SKETCHES, taken: int = TAKEN) -> np.ndarray:
    """One number per hash function: its smallest labelled items, in text order."""
    labelled = _occurrence_labelled(items)
    taken = min(taken, len(labelled))
    out = np.empty(sketches, np.uint64)
    rows = max(1, (1 << 20) // len(labelled))  # bounds the table for very long texts
    weights = _ODD[:taken]
    for at in range(0, sketches, rows):
        factors = _ODD[at : min(at + rows, sketches), None]
        ranks = labelled * factors
        ranks ^= ranks >> _SHIFT
        ranks *= factors
        first = np.argpartition(ranks, taken - 1, axis=1)[:, :taken]
        first.sort(axis=1)
        out[at : at + rows] = (_mixed(labelled[first] ^ factors) * weights).sum(axis=1, dtype=np.uint64)
    return out


def short_sketches(items: np.ndarray) -> np.ndarray:
    """Sketches by which short texts of different lengths meet; none for long ones.

    Similar texts have all but a few of their shingles in common, so the three
    common ones with the smallest hashes are near the front of both texts'
    shingles in order of hash. Every three from that front make a sketch.
    """
    if len(items) > SHORT:
        return np.zeros(0, np.uint64)
    front = len(items) - ceil(SIMILARITY * len(items) - 1e-9) + SHORT_TAKEN
    ordered = np.sort(_occurrence_labelled(items))[:front]
    chosen = np.array(list(combinations(ordered, min(SHORT_TAKEN, len(ordered)))), np.uint64)
    return _mixed((_mixed(chosen) * _ODD[: chosen.shape[1]]).sum(axis=1, dtype=np.uint64))


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Items in common, each as often as both have it."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return int(np.minimum(*counts).sum())


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the longest common subsequence of ``a`` and ``b`` covers at least
    ``similarity`` of their union.

    That leaves few items unmatched, so matches lie near the diagonal; the
    alignment looks at that band only. It runs over whole rows at a time, with
    one bit of an integer for each position.
    """
    size = len(a) + len(b)
    needed = int(np.ceil(similarity / (1 + similarity) * size - 1e-9))
    if not size or min(len(a), len(b)) < needed or _overlap(a, b) < needed:
        return False
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    common, a, b = start, a[start:], b[start:]
    width = size - 2 * needed
    band = (1 << (2 * width + 1)) - 1
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    whole = (1 << len(a)) - 1
    free = whole
    for j, y in enumerate(b.tolist()):
        if y in places:
            near = band << (j - width) if j > width else band >> (width - j)
            hit = free & places[y] & near
            free = ((free + hit) | (free - hit)) & whole
    return common + len(a) - free.bit_count() >= needed


def _sketched(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, sketches, items`` of every document that has words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in (b.iloc[at : at + _TEXTS] for b in batches for at in range(0, len(b), _TEXTS)):
            if len(known) > _WORDS_REMEMBERED:
                known.clear()
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = _WORD.findall(text.lower())
                for w in words:
                    if w not in known:
                        known[w] = xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace"))
                hashes = np.fromiter((known[w] for w in words), np.uint64, len(words))
                if len(hashes):
                    items = shingles(hashes)
                    rows.append(
                        (
                            doc_id,
                            xxhash.xxh3_128_digest(hashes.tobytes()),
                            np.concatenate([order_sketches(items), short_sketches(items)]).view(np.int64),
                            (items >> np.uint64(32)).astype("<u4").tobytes(),
                        )
                    )
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "sketches", "items"])

    return (
        documents.where("doc_id is not null")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(sketch, "doc_id long, digest binary, sketches array<long>, items binary")
    )


def _unsettled(grouped: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the groups whose texts are in more than one class, with their
    class and the number of members: ``sketch, first_id, n, component``."""
    rows = grouped.join(classes.toDF("first_id", "component"), "first_id", "left").select(
        "sketch", "first_id", "n", F.coalesce("component", "first_id").alias("component")
    )
    groups = rows.groupBy("sketch").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(groups.where("low != high").select("sketch"), "sketch")


def _further_pairs(waiting: DataFrame, links: DataFrame, per_group: int) -> DataFrame:
    """Pairs ``a, b`` of each text with up to ``per_group`` members of its groups in
    other classes, those with most links first.

    Groups overlap and often have the same leaders, so these are kept together
    until each text has every such set once."""
    ends = links.select(F.explode(F.array("a", "b")).alias("first_id"))
    degrees = ends.groupBy("first_id").agg(F.count("*").alias("degree"))
    part = F.when(F.col("n") <= per_group, F.col("first_id")).otherwise(
        F.pmod(F.xxhash64("first_id"), F.lit(per_group))
    )
    rank = F.struct(-F.coalesce("degree", F.lit(0)), "first_id", "component")
    leaders = (
        waiting.join(degrees, "first_id", "left")
        .groupBy("sketch", part.alias("part"))
        .agg(F.min(rank).alias("best"))
        .groupBy("sketch")
        .agg(F.array_sort(F.collect_list(F.struct("best.first_id", "best.component"))).alias("leaders"))
    )
    return (
        waiting.join(leaders, "sketch")
        .select("first_id", "component", "leaders")
        .distinct()
        .select("first_id", "component", F.explode("leaders").alias("leader"))
        .where(F.col("component") != F.col("leader.component"))
        .select(F.least("first_id", "leader.first_id").alias("a"), F.greatest("first_id", "leader.first_id").alias("b"))
        .distinct()
    )


def _rare_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of texts in different classes that can be similar.

    ``texts`` has ``first_id``, ``component`` and ``items``. The shingles of every text are
    put in order of how few texts have them. Two texts with enough in common for
    ``similarity`` share one of the first few; how many that are depends on their
    lengths. Shingles whose texts are all in one class make no pairs.
    """

    @F.pandas_udf("array<long>")
    def labelled(items: pd.Series) -> pd.Series:
        found = [_occurrence_labelled(np.frombuffer(x, "<u4").astype(np.uint64)) for x in items]
        return pd.Series([x.view(np.int64) for x in found], dtype=object)

    sized = texts.select("first_id", "component", (F.octet_length("items") / 4).cast("long").alias("size"), labelled("items").alias("own"))
    each = stored(sized.select("first_id", "component", "size", F.explode("own").alias("shingle")), "unsettled-shingles")
    held_by = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("first_id")
    size, common = F.col("size"), similarity / (1 + similarity)
    # Shingles that one text has come first, and are left out before.
    place = F.row_number().over(own.orderBy("texts", "shingle")) + size - F.count("*").over(own)
    first = each.join(held_by, "shingle").withColumn("place", place).where(
        F.col("place") <= size - F.ceil(size * similarity - 1e-9) + 1
    )
    spread = first.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    first = stored(first.join(spread.where("low != high").select("shingle"), "shingle"), "rare-shingles")
    shorter = first.where(F.col("place") <= size - F.ceil(size * 2 * common - 1e-9) + 1).select(
        "shingle", F.struct("size", "first_id").alias("x"), F.col("component").alias("x_component"), (size - F.col("place")).alias("x_left")
    )
    longer = first.select(
        "shingle", F.struct("size", "first_id").alias("y"), F.col("component").alias("y_component"), (size - F.col("place")).alias("y_left")
    )
    # From their first common shingle on, both texts must have enough left.
    enough = F.least("x_left", "y_left") + 1 >= (F.col("x.size") + F.col("y.size")) * common - 1e-9
    near = (F.col("x") < F.col("y")) & (F.col("x.size") >= F.col("y.size") * similarity - 1e-9) & enough
    return shorter.join(longer, "shingle").where(near & (F.col("x_component") != F.col("y_component"))).select(
        F.least("x.first_id", "y.first_id").alias("a"), F.greatest("x.first_id", "y.first_id").alias("b")
    ).distinct()


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its class of near-duplicates.

    Columns: ``doc_id``, ``class_id`` (smallest ``doc_id`` of the class) and
    ``kept`` (whether this row's id is that one). Texts are linked when the
    common subsequence of their five-word shingles covers at least
    ``similarity`` of both together, or when all their words are equal; a class
    is everything that links connect. Case and punctuation do not count. Texts
    without words, null ones included, are classes of their own, and so is a
    row without ``doc_id`` (``class_id`` null, kept).
    """
    rows = stored(_sketched(documents), "order-sketches")
    copies = stored(
        rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("sketches").alias("sketches")),
        "distinct-texts",
    )
    shared = copies.select("first_id", F.explode("sketches").alias("sketch"))
    rank = F.struct(F.xxhash64("first_id", F.col("sketch") % 4), "first_id")
    leaders = (
        shared.groupBy("sketch")
        .agg(F.min(rank)["first_id"].alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Stored, as every later step starts from these groups.
    grouped = stored(shared.join(leaders, "sketch"), "sketch-groups")
    members = grouped.where("first_id != leader")
    pairs = members.select(
        F.least("first_id", "leader").alias("a"), F.greatest("first_id", "leader").alias("b")
    ).distinct()
    pairs = stored(pairs, "candidate-pairs")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    if involved.count() <= BROADCAST_IDS:
        involved = F.broadcast(involved)
    texts = stored(rows.select("doc_id", "items").join(involved, "doc_id", "left_semi"), "candidate-texts")
    texts = texts.dropDuplicates(["doc_id"])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [aligned(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), similarity) for x, y in zip(a, b)],
            dtype=bool,
        )

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(texts.toDF("a", "items_a"), "a")
            .join(texts.toDF("b", "items_b"), "b")
            .where(similar("items_a", "items_b"))
            .select("a", "b"),
            "similar-pairs",
        )

    links = linked(pairs)
    classes = connected_components(links)

    def joined_by(pairs: DataFrame, classes: DataFrame) -> DataFrame:
        found = linked(pairs)
        return classes if found.isEmpty() else connected_components(classes.toDF("a", "b").union(found))

    # A group of two has been compared.
    waiting = stored(_unsettled(grouped.where("n > 2"), classes), "unsettled-groups")
    classes = joined_by(stored(_further_pairs(waiting, links, MORE_LEADERS), "candidate-pairs"), classes)
    unlike = (
        waiting.select("first_id").distinct()
        .join(classes.toDF("first_id", "component"), "first_id", "left")
        .withColumn("component", F.coalesce("component", "first_id"))
        .join(texts.toDF("first_id", "items"), "first_id")
    )
    classes = joined_by(stored(_rare_pairs(unlike, similarity), "candidate-pairs"), classes)
    classes = classes.toDF("first_id", "component")
    classes = copies.select("digest", "first_id").join(classes, "first_id", "left")
    found = rows.select("doc_id", "digest").join(classes, "digest")
    found = found.select("doc_id", F.coalesce("component", "first_id").alias("class_id")).distinct()
    out = documents.select("doc_id").join(found, "doc_id", "left")
    out = out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
