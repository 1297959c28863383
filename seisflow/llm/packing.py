"""Packs tokenised documents into sequences of a fixed length without padding.

Minimum bin slack: a window starts with the longest waiting piece, and a
subset-sum search picks the waiting pieces that fill the rest as closely as
possible. The search keeps the reachable sums as bits of one integer, one
shift for each length and count, and walks back through the stored integers to
the pieces that gave the best sum. It stops at the first exact fit, which a
few pieces usually reach.

Each partition packs its own documents as they stream by, so there is no
shuffle, and a task holds a bounded pool of pieces whatever the partition's
size. Documents longer than a window give whole windows first; only the rest
waits in the pool. What is left at the end of a partition is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.tokens import word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Waiting pieces above which a task packs windows.
POOL = 4096
_ID_BYTES = 4
_OUTPUT_BYTES = 16 << 20
#: Text that is tokenised at a time.
_TEXT_BYTES = 6 << 20


class Piece(NamedTuple):
    """A run of one document's ids, from position ``start`` of ``doc_tokens``."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(
            start=self.start + length, ids=self.ids[at:]
        )


def closest_fill(lengths: Iterable[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of which length fill ``capacity`` as closely as possible.

    ``lengths`` are tried in their order; ``counts`` says how many pieces of
    each length there are.
    """
    reachable, steps, within = 1, [], (1 << (capacity + 1)) - 1
    for length in lengths:
        left, take = min(counts[length], capacity // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & within
            left, take = left - take, take * 2
        if reachable >> capacity:
            break
    total, used = reachable.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] += take
    return dict(used)


class WindowPacker:
    """Packs a stream of documents; yields lists of pieces that form one sequence."""

    def __init__(self, capacity: int, pool: int = POOL) -> None:
        self.capacity, self.pool = capacity, pool
        self._waiting: dict[int, list[Piece]] = defaultdict(list)
        self._counts: dict[int, int] = {}
        self._lengths: list[int] = []  # negative, so that the longest comes first
        self._pieces = self._tokens = 0

    def _put(self, piece: Piece) -> None:
        n = piece.length
        if not self._counts.get(n):
            bisect.insort(self._lengths, -n)
        self._counts[n] = self._counts.get(n, 0) + 1
        self._waiting[n].append(piece)
        self._pieces += 1
        self._tokens += n

    def _take(self, n: int) -> Piece:
        self._counts[n] -= 1
        if not self._counts[n]:
            self._lengths.pop(bisect.bisect_left(self._lengths, -n))
        self._pieces -= 1
        self._tokens -= n
        return self._waiting[n].pop()

    def _window(self) -> list[Piece]:
        first = self._take(-self._lengths[0])
        room = self.capacity - first.length
        window = [first]
        fill = closest_fill((-n for n in self._lengths if -n <= room), self._counts, room)
        for n, times in fill.items():
            window += [self._take(n) for _ in range(times)]
            room -= n * times
        while room and self._pieces:  # no exact fit: cut a waiting piece
            piece = self._take(-self._lengths[0])
            if piece.length > room:
                piece, rest = piece.cut(room)
                self._put(rest)
            window.append(piece)
            room -= piece.length
        return window

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        whole = piece.length // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            ids = piece.ids[at * _ID_BYTES : (at + self.capacity) * _ID_BYTES]
            yield [piece._replace(start=piece.start + at, ids=ids)]
        piece = piece.cut(whole)[1]
        if piece.length:
            self._put(piece)
        if self._pieces > self.pool:
            while self._pieces > self.pool // 2 and self._tokens >= self.capacity:
                yield self._window()

    def finish(self, cut_last: bool = True) -> Iterator[list[Piece]]:
        """The remaining sequences. The last one is short; with ``cut_last`` it
        is cut into sequences whose lengths are powers of two."""
        while self._pieces:
            window = self._window()
            total = sum(p.length for p in window)
            if total == self.capacity or not cut_last:
                yield window
                continue
            while total:
                room, part = 1 << (total.bit_length() - 1), []
                total -= room
                while room:
                    piece = window.pop(0)
                    if piece.length > room:
                        piece, rest = piece.cut(room)
                        window.insert(0, rest)
                    part.append(piece)
                    room -= piece.length
                yield part


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with texts of :data:`_TEXT_BYTES`, or one longer text."""
    sizes, start, held = pc.binary_length(batch["text"]).to_pylist(), 0, 0
    for k, size in enumerate(sizes):
        if held and held + size > _TEXT_BYTES:
            yield batch.slice(start, k - start)
            start, held = k, 0
        held += size
    yield batch.slice(start)


def packed_windows(
    batches: Iterable[pa.RecordBatch], tokenizer: str, sequence_tokens: int, end_id: int, cut_last: bool = True
) -> Iterator[list[Piece]]:
    """Sequences of one partition, from batches with ``doc_id`` and ``text``."""
    end = end_id.to_bytes(_ID_BYTES, "little")
    encoder, packer = word_encoder(tokenizer), WindowPacker(sequence_tokens)
    try:
        for batch in batches:
            for part in _parts(batch):
                ids = encoder.encode(part["text"])
                for doc_id, own in zip(part["doc_id"].to_pylist(), ids):
                    own += end
                    yield from packer.add(Piece(doc_id, 0, own, len(own) // _ID_BYTES))
    finally:
        encoder.forget()
    yield from packer.finish(cut_last)


def in_batches(rows: Iterable[tuple[tuple, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a bounded size from rows that come with their bytes."""
    held, size = [], 0
    for row, n in rows:
        held.append(row)
        size += n
        if size > _OUTPUT_BYTES:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema
            )
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema
        )


def first_sequence_id() -> int:
    """Sequence ids of a partition count up from here; no two partitions overlap."""
    return TaskContext.get().partitionId() << 33


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise whole texts and pack them; one row per piece of a document.

    Every document is its ids followed by ``end_id``; null text counts as
    empty, so each row of the input gives at least that one id. Every id lies
    in exactly one piece. Columns: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    of the piece in its sequence, and ``ids`` as little-endian unsigned 32-bit
    integers. Repeated or null ``doc_id`` values are packed like any other.
    """
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema([*((n, pa.int64()) for n in names), ("ids", pa.binary())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
        windows = packed_windows(batches, tokenizer, sequence_tokens, end_id)
        for number, window in enumerate(windows, first_sequence_id()):
            offset = 0
            for p in window:
                yield (p.doc_id, p.start, p.length, p.doc_tokens, number, offset, p.ids), len(p.ids)
                offset += p.length

    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(
        lambda batches: in_batches(pieces(batches), schema),
        ", ".join(f"{n} long" for n in names) + ", ids binary",
    )
