"""Repeated passages, removed by sorting suffixes across the corpus.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
somewhere else, in the same or another document.

Sorting every suffix would multiply the text, so only some suffixes are sorted.
Each string of ``LENGTH`` bytes names one of its own places as its anchor (the
place whose following bytes hash lowest), so equal strings have equal anchors,
and neighbouring strings mostly share one.

1. Anchors whose following bytes occur once in the corpus cannot belong to a
   repeat and are dropped.
2. The suffixes at the remaining anchors, with the text before them, are
   partitioned by range of their leading bytes; Spark samples the splitters.
   Equal leading bytes never straddle a boundary, so no repeat is lost there.
3. Each partition sorts its suffixes by multikey quicksort, and the reversed
   text before them as well.  Two strings around an anchor are equal when they
   agree on both sides, which the runs of common prefixes in both orders show.

Exact copies of a document are represented by one of them, so a text that is
copied a million times is sorted once.

Defined results for odd input: null is an empty text; texts shorter than
``LENGTH`` are kept whole; ids must be unique, and rows without one are compared
with nothing and kept whole; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.hashing import chunks, mix, text_bytes
from retailflow.llm.membership import key_filter, may_hold
from retailflow.llm.neighbours import whole_groups
from retailflow.sources.tables import materialize, table_path

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM  # the farthest an anchor lies from the start of its string
LEAD = 16  # leading bytes that partition the suffixes


def _gram_hashes(part: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every place; the last places see zeros."""
    padded = np.concatenate([part, np.zeros(GRAM + 8, np.uint8)])
    h = np.empty(len(part) + GRAM, np.uint64)
    for r in range(8):
        out = h[r::8]
        out[:] = padded[r:r + 8 * len(out)].view("<u8")
    mix(h)
    for width in (8, 16, 32):
        h[:-width] += (h[width:] ^ (h[width:] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * width)
    return mix(h[:len(part)].copy())


def anchors(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, anchor, first, last, hash) for runs of strings that share an anchor; places count from the part's start."""
    grams = _gram_hashes(part)
    bits = np.uint64(max(20, len(part).bit_length()))
    low = (grams >> bits << bits) | np.arange(len(part), dtype=np.uint64)
    width = 1
    while width * 2 <= REACH + 1:
        low[:-width] = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = REACH + 1 - width
    low[:len(low) - rest] = np.minimum(low[:len(low) - rest], low[rest:])
    count = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) + np.repeat(bounds[:-1] - (np.cumsum(count) - count), count)
    at = (low[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
    last = np.concatenate([cut[1:], [len(at)]])[:len(cut)] - 1
    return text[cut], at[cut], start[cut], start[last], grams[at[cut]]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, bounds = text_bytes(batch.column(1))
        for a, b in chunks(bounds):
            own = bounds[a:b + 1] - bounds[a]
            text, at, first, last, gram = anchors(data[bounds[a]:bounds[b]], own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(ids[a + text]), pa.array((at - own[text]).astype(np.int32)),
                 pa.array((at - last).astype(np.int16)), pa.array((at - first).astype(np.int16))],
                ["gram", "id", "at", "near", "far"])


def _drop_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "gram"):
        gram = table.column("gram").to_numpy()
        same = np.concatenate([[False], gram[1:] == gram[:-1], [False]])
        yield from table.filter(pa.array(same[1:] | same[:-1])).drop_columns("gram").combine_chunks().to_batches()


def _cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that its strings cover."""
    for batch in batches:
        ids = batch.column("id").to_pylist()
        for i, spots in enumerate(batch.column("spots")):
            text = batch.column("text")[i].as_py().encode()
            at, near, far = (spots.values.field(k).to_numpy() for k in ("at", "near", "far"))
            pieces = [text[a - f:a - n + LENGTH] for a, n, f in zip(at.tolist(), near.tolist(), far.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[f:f + LEAD] for p, f in zip(pieces, far.tolist())], pa.binary()),
                 pa.array(np.full(len(at), ids[i])), pa.array(at), pa.array(near), pa.array(far), pa.array(pieces, pa.binary())],
                ["lead", "id", "at", "near", "far", "piece"])


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """The order of equally long byte strings (one per row, a multiple of 8 wide).

    The characters are machine words: ties on one word are parted by the next,
    and strings without a tie drop out.
    """
    words = rows.view(">u8").astype(np.uint64)
    order, slots, group = np.arange(len(rows)), np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for depth in range(words.shape[1]):
        key = words[order[slots], depth]
        by = np.lexsort((key, group))
        order[slots] = order[slots[by]]
        key, group = key[by], group[by]
        split = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(split)
        tied = ~(split & np.concatenate([split[1:], [True]]))
        slots, group = slots[tied], group[tied]
        if not len(slots):
            break
    return order


def _prefix_runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows and, for each but the first, the length of the prefix it shares with the one before."""
    order = multikey_quicksort(rows)
    shared = np.empty(len(rows), np.int64)
    shared[:1] = 0
    for a in range(1, len(rows), 8192):
        b = min(a + 8192, len(rows))
        differ = rows[order[a:b]] != rows[order[a - 1:b - 1]]
        shared[a:b] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, shared


def repeated_strings(near: np.ndarray, far: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(row, offset): the strings around the anchors that occur twice or more; offset is how far before the anchor they start."""
    n, left = len(pieces), -(-REACH // 8) * 8
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    anchor = ends - np.array([len(p) for p in pieces]) + far
    data = np.concatenate([np.zeros(left, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    # Bytes of neighbouring pieces in the margins are never asked for: a string lies within its piece.
    after = data[(anchor + left)[:, None] + np.arange(LENGTH)]
    before = data[(anchor + left)[:, None] - 1 - np.arange(left)]
    (right_order, right), (left_order, back) = _prefix_runs(after), _prefix_runs(before)
    none = np.zeros(0, np.int64)
    row, offset = [none], [none]
    run_after, run_before = np.empty(n, np.int64), np.empty(n, np.int64)
    for o in range(int(near.min()), int(far.max()) + 1):
        held = np.flatnonzero((near <= o) & (o <= far))
        if len(held) < 2:
            continue
        run_after[right_order] = np.cumsum(right < LENGTH - o)
        run_before[left_order] = np.cumsum(back < o)
        key = run_after[held] * (n + 1) + run_before[held]
        order = np.argsort(key)
        key = key[order]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        twice = held[order[same[1:] | same[:-1]]]
        row.append(twice)
        offset.append(np.full(len(twice), o))
    return np.concatenate(row), np.concatenate(offset)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, end) of repeated bytes, from suffixes sorted by their leading bytes."""
    for table in whole_groups(batches, "lead"):
        ids, at, near, far = (table.column(c).to_numpy().astype(np.int64) for c in ("id", "at", "near", "far"))
        row, offset = repeated_strings(near, far, table.column("piece").to_pylist())
        if not len(row):
            continue
        order = np.lexsort((-offset, row))
        row, start = row[order], at[row[order]] - offset[order]
        first = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])
        last = np.concatenate([first[1:], [True]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row[first]]), pa.array(start[first]), pa.array(start[last] + LENGTH)], ["id", "start", "end"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, runs = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text, parts, end, n = text.encode(), [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans):
                if span[0] > end or not n:
                    parts.append(text[end:span[0]])
                    n += 1
                end = max(end, span[1])
            kept.append(b"".join([*parts, text[end:]]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         ["id", "n_spans", "kept"])


def repeated_spans(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """(id, start, end) of repeated bytes in documents ``(id, text)``, except those listed in ``copies``."""
    found = texts.mapInArrow(_find_anchors, "gram long, id long, at int, near short, far short")
    shared = (found.repartition("gram").sortWithinPartitions("gram")
              .mapInArrow(_drop_single, "id long, at int, near short, far short"))
    spots = (shared.groupBy("id").agg(F.collect_list(F.struct("at", "near", "far")).alias("spots"))
             .join(copies, "id", "left_anti"))
    spots = materialize(spots.withColumn("key", F.xxhash64("id")))
    likely = texts.withColumn("filter", key_filter(spots, "key")).where(may_hold(F.col("filter"), F.xxhash64("id")))
    suffixes = (likely.select("id", "text").join(spots.drop("key"), "id")
                .mapInArrow(_cut_suffixes, "lead binary, id long, at int, near short, far short, piece binary"))
    return (suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
            .mapInArrow(_compare, "id long, start long, end long"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's remaining bytes: (doc_id, n_bytes, n_spans, kept).

    ``kept`` is binary, because a repeat may begin or end inside a character.
    """
    every = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = every.where("id IS NOT NULL")
    long_ones = texts.where(F.octet_length("text") >= LENGTH).select("id", F.sha2("text", 256).alias("digest"))
    groups = long_ones.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n")).where("n > 1")
    copied = materialize(long_ones.join(groups, "digest").select("id", "first"))
    spans = (repeated_spans(texts, copied.where("id <> first").select("id"))
             .join(copied.select("id"), "id", "left_anti")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    spans = materialize(spans.withColumn("key", F.xxhash64("id")))
    likely = texts.withColumn("filter", key_filter(spans, "key"))
    part = likely.where(may_hold(F.col("filter"), F.xxhash64("id"))).select("id", "text").join(spans.drop("key"), "id")
    part = part.mapInArrow(_remove, "id long, n_spans long, kept binary")
    whole = copied.select("id", F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    changed = part.union(whole)
    rest = every.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("own"))
    return rest.join(changed, "id", "left").select(
        F.col("id").alias(doc_id), "n_bytes", F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", "own").alias("kept"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    left = remove_repeats(spark.read.parquet(table_path(root, "documents")))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
