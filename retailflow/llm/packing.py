"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of the squared lengths of its pieces).  Pieces are placed longest first; each
goes to the open sequence whose remaining capacities, weighted and taken
relative to the whole, leave the smallest norm among those with room in every
dimension, and opens a new one if none has room.

Pieces are dealt by hash into tasks of a bounded number of pieces, each packed
by itself.  A task of tens of thousands of pieces leaves at most a few sequences
partly filled, so dealing costs next to nothing.  Only lengths are dealt; the
token ids join their pieces once every place is known.

Defined results for odd input: a null or empty text is one separator token;
longer documents are cut into full pieces and a rest; an empty table packs into
nothing; repeated ids, and rows without an id, are packed as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tokens import Encoder, tokenizer_path
from retailflow.sources.tables import materialize, table_path


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each dimension in the choice.

    documents and attention are unlimited when None.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.float64)


def _cut(path: str, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(path)
        for batch in batches:
            for first, tokens, bounds in encoder.encode(batch.column(1)):
                sizes = np.diff(bounds)
                pieces = -(-sizes // most)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[doc] - piece * most, most)
                raw = tokens.astype("<u4").tobytes()
                at = (bounds[doc] + piece * most) * 4
                ids = [raw[a:a + 4 * n] for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + first)), *map(pa.array, (piece.astype(np.int32), piece * most, length)),
                     pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
    return run


def cut_documents(docs: DataFrame, tokenizer: str, most: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``most`` tokens of every document, each document ended by a separator.

    ``ids`` holds a piece's token ids, little-endian and 32 bits each.
    """
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _cut(tokenizer, most), "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence (0, 1, ...) of every piece."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1)
    if (need > limits).any():
        raise ValueError("a piece is larger than a sequence")
    chosen = np.empty(len(lengths), np.int64)
    room = np.empty((len(lengths) + 1, 3))  # of the open sequences
    name = np.empty(len(lengths) + 1, np.int64)
    open_, made = 0, 0
    least = need.min(axis=0) if len(need) else limits
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:open_] - need[i]
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            best = fits[np.argmin(((left[fits] / limits) ** 2) @ weights)]
        else:
            best, room[open_], name[open_] = open_, limits, made
            open_, made = open_ + 1, made + 1
        chosen[i] = name[best]
        room[best] -= need[i]
        if (room[best] < least).any():  # full: nothing fits any more
            open_ -= 1
            room[best], name[best] = room[open_], name[open_]
    return chosen


def _pack(capacity: Capacity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        bins = best_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        begin = ends - lengths[order]
        offset = begin - np.maximum.accumulate(np.where(first, begin, 0))
        task = TaskContext.get().partitionId()
        table = table.take(pa.array(order)).append_column("sequence_id", pa.array((task << 32) + bins[order]))
        yield from table.append_column("offset", pa.array(offset)).combine_chunks().to_batches()
    return run


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), task_rows: int = 40_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (doc_id, piece, length, ...)."""
    tasks = max(1, -(-pieces.count() // task_rows))
    types = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    return pieces.repartition(tasks, "doc_id", "piece").mapInArrow(
        _pack(capacity), f"{types}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(), **columns) -> DataFrame:
    """Every piece of every document: its token ids, their checksum, its sequence and its place there."""
    path = tokenizer or tokenizer_path()
    pieces = materialize(cut_documents(docs, path, capacity.tokens, **columns)
                         .withColumn("_row", F.monotonically_increasing_id()))
    placed = materialize(pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity))
    # Places are small beside the ids: they are hashed, so that the ids need no sorting.
    whole = pieces.select("_row", "ids").join(placed.hint("shuffle_hash"), "_row")
    return whole.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; each piece's ids are given by their checksum."""
    return pack_documents(spark.read.parquet(table_path(root, "documents"))).drop("ids")
