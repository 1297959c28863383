"""Removes passages that a document shares with an earlier one, by alignment.

Documents that overlap have runs of lines in common. From every line one run
goes forwards and one backwards, until it has enough words for a passage, so
such runs cover every common passage. Each run pairs every later document with
the first one that has it, which gives at most one pair per run however common
it is. The two documents of a pair are aligned with patience diff: lines that
are unique in both anchor the alignment, and equal neighbours extend it. Aligned
blocks are then deleted from the later document, while the first one keeps them,
so every passage survives once. Lines of the same wording elsewhere in the
document, outside the aligned blocks, stay.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import stored

#: Aligned blocks with fewer words stay: they are too short to be a passage.
BLOCK_WORDS = 5


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, given by their first place, whose second places rise."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect.bisect_left(tails, j)
        back.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [j]
        ends[at : at + 1] = [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of the lines that patience diff aligns, in order."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        places = {y: k for k, y in enumerate(b[j:j_end], j) if once_b[y] == 1}
        anchors = _increasing(
            [(k, places[x]) for k, x in enumerate(a[i:i_end], i) if once_a[x] == 1 and x in places]
        )
        if not anchors:
            continue
        for (p, q), (p_end, q_end) in zip([(i, j), *anchors], [*anchors, (i_end, j_end)]):
            todo.append((p, p_end, q, q_end))
    return sorted(set(out))


def repeated_lines(first: list[int], later: list[int], words: list[int], least: int) -> list[int]:
    """Places in ``later`` of aligned blocks that have at least ``least`` words."""
    out: list[int] = []
    block: list[int] = []
    previous = (-2, -2)
    for match in [*patience_matches(first, later), (-9, -9)]:
        if match != (previous[0] + 1, previous[1] + 1):
            if sum(words[k] for k in block) >= least:
                out += block
            block = []
        block.append(match[1])
        previous = match
    return out


def _hash(data: str | bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def passage_runs(lines: list[int], words: list[int], least: int) -> set[int]:
    """Hashes of the shortest runs with ``least`` words from, and up to, each line."""
    spans = set()
    ends = list(accumulate(words))
    for at, (own, end) in enumerate(zip(words, ends)):
        if own and end - own + least <= ends[-1]:
            spans.add((at, bisect.bisect_left(ends, end - own + least)))
        if own and end >= least:
            spans.add((bisect.bisect_right(ends, end - least), at))
    return {lines[i] if i == j else _hash(np.array(lines[i : j + 1]).tobytes()) for i, j in spans}


def _hashed_lines(batches: Iterator[pd.DataFrame], block_words: int) -> Iterator[pd.DataFrame]:
    """Hash and number of words of every line, and the runs that could be a passage."""
    for batch in batches:
        split = [[" ".join(x.split()) for x in text.split("\n")] for text in batch["text"]]
        lines = [[_hash(x) for x in own] for own in split]
        words = [[x.count(" ") + 1 if x else 0 for x in own] for own in split]
        runs = [list(passage_runs(x, n, block_words)) for x, n in zip(lines, words)]
        yield batch[["doc_id", "version"]].assign(lines=lines, words=words, runs=runs)


def remove_repeated_passages(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document without the passages it shares with earlier ones.

    Documents are ordered by ``doc_id``. Columns: ``doc_id``, ``text`` (the
    remaining lines, unchanged) and ``removed_lines``. Lines are compared
    without differences in white space. Null text stays null; a document that
    is wholly repeated gets an empty text. Rows without ``doc_id`` stay as they
    are, and rows that repeat both id and text are treated alike.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    hashed = stored(
        rows.where("doc_id is not null and text is not null").mapInPandas(
            lambda batches: _hashed_lines(batches, block_words),
            "doc_id long, version long, lines array<long>, words array<int>, runs array<long>",
        ),
        "document-lines",
    )
    lined = hashed.select(F.struct("doc_id", "version").alias("key"), "lines", "words")
    each = hashed.select(F.struct("doc_id", "version").alias("key"), F.explode("runs").alias("run"))
    shared = (
        each.groupBy("run")
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .where("first != last")
        .select("run", "first")
    )
    pairs = each.join(shared, "run").where("key != first").select("first", "key").distinct()
    texts = lined.dropDuplicates(["key"])

    @F.pandas_udf("array<int>")
    def repeated(first: pd.Series, later: pd.Series, words: pd.Series) -> pd.Series:
        found = [
            np.array(repeated_lines(a.tolist(), b.tolist(), w.tolist(), block_words), np.int32)
            for a, b, w in zip(first, later, words)
        ]
        return pd.Series(found, dtype=object)

    removed = (
        pairs.join(texts.select(F.col("key").alias("first"), F.col("lines").alias("first_lines")), "first")
        .join(texts, "key")
        .select("key", F.explode(repeated("first_lines", "lines", "words")).alias("place"))
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
        .select("key.doc_id", "key.version", "places")
    )
    removed = stored(removed, "repeated-lines")
    left = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("places", at))
    return rows.join(removed, ["doc_id", "version"], "left").select(
        "doc_id",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("removed_lines"),
    )
