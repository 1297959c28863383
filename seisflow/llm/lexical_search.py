"""Ranked lexical search by NRA: impact-sorted lists, read front to back.

A document's score for an item is the sum, over the item's terms, of the
term's weight times its impact in the document. The documents are dealt into
shards of a bounded size. In a shard every term has a list of the documents
that hold it, those with the largest impact first. For an item the lists of
its terms are read a block at a time. What has been read gives every document
a lower bound; what the next entry of each unread list could add gives its
upper bound. Reading ends once no other document can reach the best ones, not
even a tie, and the scores of those have no gap left. The best of all shards
are then ranked together.

Only the counts of terms that some item has are stored, one row for each
document, so a lost executor repeats part of one step.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import stored

#: Results of each item.
TOP = 20
#: Documents in a shard, and term counts after which it is closed earlier.
SHARD_DOCUMENTS = 1 << 16
SHARD_COUNTS = 1 << 22
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 5_000
#: Entries of every list that are read at a time.
READ = 256

#: ASCII letters and digits and everything beyond ASCII make up terms; only
#: ASCII letters are lower-cased.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


class _Lists:
    """Impact-sorted lists of one shard: of each term the places of its
    documents and their impacts, the largest first."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray) -> None:
        order = np.lexsort((document, -impact, term))
        self._document, self._impact = document[order], impact[order]
        found, starts = np.unique(term[order], return_index=True)
        self._at = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self._at.get(term, (0, 0))
        return self._document[start:end], self._impact[start:end]


def best_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, top: int, read: int = READ
) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the ``top`` documents, best first.

    ``lists`` holds for each term the places of documents and what the term
    adds to their scores, in falling order. Equal scores go by ``ids``.
    """
    lists = [(d, s) for d, s in lists if len(d)]
    lower = np.zeros(len(ids), np.int64)
    unseen = np.ones((len(lists), len(ids)), bool)
    open_lists, at = list(range(len(lists))), 0
    candidates = None  # all documents, until no new one can get in
    while True:
        for k in open_lists:
            documents, scores = lists[k][0][at : at + read], lists[k][1][at : at + read]
            lower[documents] += scores
            unseen[k, documents] = False
        at += read
        open_lists = [k for k in open_lists if at < len(lists[k][0])]
        if not open_lists:
            break
        next_scores = np.array([lists[k][1][at] for k in open_lists])
        places = np.flatnonzero(lower) if candidates is None else candidates
        if len(places) <= top:
            if candidates is None:
                read *= 2
                continue
        least = np.partition(lower[places], -min(top, len(places)))[-min(top, len(places))]
        if candidates is None and next_scores.sum() >= least:
            read *= 2
            continue
        gaps = next_scores @ unseen[np.ix_(open_lists, places)]
        candidates = places[lower[places] + gaps >= least]
        gaps = gaps[lower[places] + gaps >= least]
        if not gaps.any():
            break
        read *= 2
    places = np.flatnonzero(lower) if candidates is None else candidates
    places = places[np.lexsort((ids[places], -lower[places]))][:top]
    return places, lower[places]


def _counted(documents: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document that has terms: the
    number of all its terms, and how often each wanted one occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if found := terms(text):
                    counts = Counter(map(wanted.get, found))
                    counts.pop(None, None)
                    rows.append((doc_id, len(found), list(counts), list(counts.values())))
            columns = zip(*rows) if rows else [[]] * 4
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n", "terms", "counts"]
            )

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>"
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, documents, counts = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            held.append(part)
            documents, counts = documents + len(part), counts + len(part["terms"].flatten())
            if documents >= SHARD_DOCUMENTS or counts >= SHARD_COUNTS:
                yield pa.Table.from_batches(held)
                held, documents, counts = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(documents: DataFrame, items: pd.DataFrame, top: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents of every shard."""
    spark = documents.sparkSession
    asked = [Counter(terms(text)) for text in items["text"]]
    wanted = {term: k for k, term in enumerate(dict.fromkeys(t for own in asked for t in own))}
    counted = stored(_counted(documents, wanted), "term-counts")
    totals = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    held_by = dict(
        counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow().to_pandas().itertuples(index=False)
    )
    n, length = totals["documents"], totals["terms"] or 1
    weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held_by.items()}
    questions = [
        (number, [(wanted[t], times * weights[wanted[t]]) for t, times in own.items() if weights.get(wanted[t])])
        for number, own in zip(items["item"].tolist(), asked)
    ]
    sent = spark.sparkContext.broadcast(questions)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            ids = np.array([(1 << 63) - 1 if i is None else i for i in shard["doc_id"].to_pylist()])
            lengths = [12 * (75 + 25 * own * n // length) for own in shard["n"].to_pylist()]
            sizes = shard["terms"].combine_chunks().value_lengths().to_numpy()
            document = np.repeat(np.arange(len(ids)), sizes)
            counts = shard["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            impact = 1_000_000_000 * counts // (1000 * counts + np.array(lengths, np.int64)[document])
            lists = _Lists(shard["terms"].combine_chunks().flatten().to_numpy(), document, impact)
            out = []
            for number, own in sent.value:
                weighted = [(d, weight * s) for (d, s), weight in ((lists.of(t), w) for t, w in own)]
                places, scores = best_documents(weighted, ids, top)
                out.append((np.full(len(places), number), places, scores))
            nothing = np.zeros(0, np.int64)
            number, places, scores = (np.concatenate([nothing, *c]) for c in zip(*out, strict=True)) if out else [nothing] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), shard["doc_id"].combine_chunks().take(pa.array(places)), pa.array(scores)],
                ["item", "doc_id", "score"],
            )

    return counted.mapInArrow(search, "item long, doc_id long, score long").where("score > 0")


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for every item: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``. It is the set of questions and may
    be of any size: the documents are read once for every ``BLOCK_ITEMS`` of
    them. A term weighs the more the fewer documents hold it, and adds the more
    the more often it occurs, measured by the document's length. Scores are
    whole numbers; documents that share no term with an item are not listed for
    it, equal scores go by ``doc_id``, and ranks count from 1 without gaps. Null
    texts have no terms. Rows that repeat an id are documents of their own, and
    so are items that repeat an id with another text; equal items count once.
    """
    numbered = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = max(1, -(-numbered.count() // BLOCK_ITEMS))
    numbered = stored(
        numbered.select(
            F.monotonically_increasing_id().alias("item"),
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"),
            "*",
        ),
        "search-items",
    )
    found = None
    for block in range(blocks):
        own = numbered.where(F.col("block") == block).select("item", "text").toArrow().to_pandas()
        best = _search_block(documents, own, top)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
