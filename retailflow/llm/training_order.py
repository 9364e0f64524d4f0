"""Token sequences stored in training order, for sequential and resumable reads.

Documents are written one after another into sequences of equal length.  A keyed
Feistel network permutes the numbers of the sequences: it maps the next power of
four onto itself, and numbers that fall outside are mapped again (cycle walking)
until they fall inside.  Every sequence so gets its own slot without sorting or
shuffling by a random column, and the same key gives the same order again.

Slots are stored by range in shards.  Each shard holds ``shard_rows`` records of
``2 * length`` bytes (little-endian unsigned 16-bit ids) in slot order, so a
reader finds slot ``s`` in shard ``s // shard_rows`` and can resume anywhere.

Defined results for odd input: a null or empty text is one separator; the last
sequence of a task's documents is filled up with separators and ``n_tokens``
says how many ids count; an empty table has no sequences; repeated ids, and rows
without an id, are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tokens import SEPARATOR, Encoder, tokenizer_path
from retailflow.operators.keys import number_rows
from retailflow.sources.tables import scratch_root, table_path


NAMELESS = -(1 << 63)  # stands for the id of rows without one


@dataclass(frozen=True)
class Layout:
    """length: ids per sequence; shard_rows: sequences per shard; key: names the order."""

    length: int = 2048
    shard_rows: int = 4096
    key: int = 1


def _cut(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = Encoder.of(path), zstandard.ZstdCompressor(level=1)
        rest, rest_docs = np.zeros(0, "<u2"), np.zeros(0, np.int64)

        def rows(ids: np.ndarray, docs: np.ndarray, used: int) -> pa.RecordBatch:
            held = [[None if d == NAMELESS else d for d in pd.unique(row).tolist()] for row in docs.reshape(-1, length)]
            sizes = np.full(len(held), length)
            sizes[-1] = used
            return pa.RecordBatch.from_arrays(
                [pa.array(held, pa.list_(pa.int64())), pa.array(sizes.astype(np.int32)),
                 pa.array([pack.compress(r.tobytes()) for r in ids.reshape(-1, length)], pa.binary())],
                ["doc_ids", "n_tokens", "packed"])

        for batch in batches:
            names = batch.column(0).fill_null(NAMELESS).to_numpy(zero_copy_only=False)
            for first, ids, bounds in encoder.encode(batch.column(1)):
                ids = np.concatenate([rest, ids.astype("<u2")])
                docs = np.concatenate([rest_docs, np.repeat(names[first:first + len(bounds) - 1], np.diff(bounds))])
                full = len(ids) // length * length
                if full:
                    yield rows(ids[:full], docs[:full], length)
                rest, rest_docs = ids[full:], docs[full:]
        if len(rest):
            fill = length - len(rest)
            yield rows(np.pad(rest, (0, fill), constant_values=SEPARATOR), np.pad(rest_docs, (0, fill), "edge"), len(rest))
    return run


def permute(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0..total-1, applied to some of its numbers."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            f = (right + np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % 2 ** 64)) * np.uint64(0xFF51AFD7ED558CCD)
            f ^= f >> np.uint64(32)
            f *= np.uint64(0xC4CEB9FE1A85EC53)
            left, right = right, left ^ (f >> np.uint64(40) & mask if half <= 24 else f >> np.uint64(16) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        ids = pa.array([unpack.decompress(p) for p in batch.column("packed").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("shard", "slot", "n_tokens", "doc_ids")], ids],
                                         ["shard", "slot", "n_tokens", "doc_ids", "ids"])


def write_in_training_order(docs: DataFrame, folder: str, layout: Layout = Layout(), tokenizer: str | None = None,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store all documents as shards under ``folder`` and return them: shard, slot, n_tokens, doc_ids, ids."""
    sequences = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        _cut(tokenizer or tokenizer_path(), layout.length), "doc_ids array<long>, n_tokens int, packed binary")
    numbered = number_rows(sequences, "number", start=0)
    total = numbered.count()
    slot = F.pandas_udf(lambda n: pd.Series(permute(n.to_numpy(), total, layout.key)), "long")
    shards = max(1, -(-total // layout.shard_rows))
    placed = (numbered.withColumn("slot", slot("number"))
              .withColumn("shard", F.floor(F.col("slot") / layout.shard_rows).cast("int"))
              .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
              .mapInArrow(_unpack, "shard int, slot long, n_tokens int, doc_ids array<long>, ids binary"))
    placed.write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def read_from(spark: SparkSession, folder: str, slot: int, layout: Layout = Layout()) -> DataFrame:
    """The sequences from a slot on; earlier shards are not opened."""
    return spark.read.parquet(folder).where((F.col("shard") >= slot // layout.shard_rows) & (F.col("slot") >= slot))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every sequence of the corpus is stored, which documents it holds, and a checksum of its ids."""
    stored = write_in_training_order(spark.read.parquet(table_path(root, "documents")), scratch_root(spark, "training-order"))
    return stored.select("slot", "shard", (F.col("slot") % Layout().shard_rows).cast("int").alias("record"), "n_tokens",
                         "doc_ids", F.crc32("ids").alias("ids_crc32"))
