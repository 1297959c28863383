"""Token sequences written in training order, as shards with a fixed stride.

Training reads sequences in random order, and random reads are slow. Here the
shuffling is done once, when the data are written: a keyed permutation gives
every sequence a slot in the training order, and the shards hold the slots one
after the other. The permutation is a Feistel network over the smallest square
of a power of two that holds all slots; a value that falls outside is
permuted again until it lands inside (cycle walking). It needs no table and
no sort of random numbers, and the same key gives the same order again.

Every sequence takes the same number of bytes, so slot ``s`` starts at byte
``(s mod shard size) * stride`` of shard ``s // shard size``. A training job
that stopped at any slot can seek there and read on.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import stored
from seisflow.llm.packing import END_ID, SEQUENCE_TOKENS, first_sequence_id, in_batches, packed_windows

#: Sequences in a shard: 64 MiB of 16-bit ids at 2048 tokens each.
SHARD_SEQUENCES = 16_384
_ROUNDS = 6
_CODEC = "zstd"


def training_slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """Slot of each sequence number below ``total``: a permutation chosen by ``key``."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, _ROUNDS, dtype=np.uint64)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        return (left << np.uint64(half)) | right

    slots = permute(index.astype(np.uint64))
    while (outside := slots >= total).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _sequences(documents: DataFrame, tokenizer: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """Packed sequences as ``partition, place, tokens, ids`` with 16-bit ids.

    The ids are compressed here, once, as they are both stored and shuffled.
    """
    schema = pa.schema(
        [("partition", pa.int64()), ("place", pa.int64()), ("tokens", pa.int32()), ("ids", pa.binary())]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
        partition = first_sequence_id()
        windows = packed_windows(batches, tokenizer, sequence_tokens, end_id, cut_last=False)
        for place, window in enumerate(windows):
            ids = np.frombuffer(b"".join([p.ids for p in window]), "<u4")
            if len(ids) and ids.max() > 0xFFFF:
                raise ValueError("the vocabulary does not fit 16-bit ids")
            packed = pa.compress(ids.astype("<u2").tobytes(), _CODEC, asbytes=True)
            yield (partition, place, len(ids), packed), len(packed)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        lambda batches: in_batches(rows(batches), schema),
        "partition long, place long, tokens int, ids binary",
    )


def write_training_shards(
    documents: DataFrame,
    tokenizer: str,
    folder: str,
    key: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise, pack and write all documents to ``folder``; returns the index.

    ``folder`` is a path or URI that all executors reach. The index has one row
    per sequence: ``slot`` (0, 1, 2 ... without gaps), ``shard`` (file name),
    ``byte_offset``, ``tokens`` (the rest of the stride is filled with
    ``end_id``) and ``crc32`` of the stored bytes. A task writes a shard under
    a name of its own and renames it when complete, so a repeated task replaces
    the file with the same bytes. No documents give an empty index.
    """
    sequences = stored(_sequences(documents, tokenizer, sequence_tokens, end_id), "packed-sequences")
    counts = sequences.groupBy("partition").agg(F.count("*").alias("n"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = sequences.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(training_slots(index.to_numpy(), total, key))

    ordered = (
        sequences.join(F.broadcast(starts), "partition")  # one small row per partition
        .select(slot(F.col("start") + F.col("place")).alias("slot"), "tokens", "ids")
        .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
        # One partition for each range of slots; the ranges are known, so none are sampled.
        .repartitionById(max(1, -(-total // shard_sequences)), F.col("shard").cast("int"))
        .sortWithinPartitions("slot")
    )
    stride = 2 * sequence_tokens
    filling = end_id.to_bytes(2, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _file_system(folder)
        target.create_dir(root, recursive=True)
        out, name, temporary = None, "", ""

        def close() -> None:
            if out is not None:
                out.close()
                target.move(temporary, f"{root}/{name}")

        for batch in batches:
            rows = []
            for number, shard, tokens, ids in zip(*(batch[c].to_pylist() for c in ("slot", "shard", "tokens", "ids"))):
                if name != f"shard-{shard:06d}.bin":
                    close()
                    name = f"shard-{shard:06d}.bin"
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    out = target.open_output_stream(temporary)
                record = pa.decompress(ids, 2 * tokens, _CODEC, asbytes=True)
                record += filling * (sequence_tokens - tokens)
                out.write(record)
                rows.append((number, name, number % shard_sequences * stride, tokens, zlib.crc32(record)))
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                columns[3] = columns[3].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "byte_offset", "tokens", "crc32"])
        close()

    index = ordered.mapInArrow(write, "slot long, shard string, byte_offset long, tokens int, crc32 long")
    return stored(index, "shard-index")
