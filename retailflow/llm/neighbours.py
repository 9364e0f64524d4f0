"""Near-duplicate texts: an exact Jaccard join whose candidates are pruned by their odds.

Texts are compared by their sets of five-word shingles.

1. Texts with the same set form a class; one of them stands for all.
2. Banded MinHash keys bring candidates together.  In each bucket, pairs compare
   their MinHash values a few at a time and drop out once the posterior
   probability that they reach the threshold falls below a tolerance.  What is
   left of a bucket is passed on as one tree of links per cluster, not as pairs.
3. Joined trees give groups that hold every surviving pair.  Within each group
   all pairs are verified on the full shingle sets and counted.

Buckets and groups larger than a block are compared block against block in
different tasks, so no group has to fit into one.

Defined results for odd input: texts without words (null, empty, punctuation)
are alone in their class and link to nothing; texts under five words have one
shingle, all their words; ids must be unique integers, and rows without one are
compared with nothing and stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.components import components
from retailflow.llm.hashing import LETTERS, chunks, mix, split_words, text_bytes
from retailflow.llm.membership import key_filter, may_hold
from retailflow.sources.tables import materialize, table_path

WORDS = 5
SIMILARITY = 0.8
TOLERANCE = 1e-6
HASHES, ROWS, BANDS, STEP = 128, 3, 18, 16
BLOCK = 2048
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, some texts at a time, with the first one's index."""
    data, bounds = text_bytes(texts)
    for first, last in chunks(bounds):
        words, counts, *_ = split_words(data, bounds[first:last + 1], LETTERS)
        sets = []
        for w in np.split(words, np.cumsum(counts)[:-1]):
            n = max(len(w) - WORDS + 1, min(len(w), 1))
            total = np.zeros(n, np.uint64)
            for k in range(min(WORDS, len(w))):
                total += w[k:k + n] * _PLACES[k]
            sets.append(np.unique(mix(total)))
        yield first, sets


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, set, n, keys, hashes): a digest of the shingle set, its size, band keys and MinHash values."""
    for batch in batches:
        ids = batch.column(0)
        for first, sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            if not len(some):
                continue
            flat, at = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
            low = np.stack([np.minimum.reduceat(flat * f, at) for f in _FACTORS], axis=1)
            keys = (low[:, :ROWS * BANDS].reshape(-1, BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=2, dtype=np.uint64)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            digest = np.add.reduceat(mix(flat * np.uint64(3)), at) ^ np.add.reduceat(flat, at)
            short = np.ascontiguousarray((low >> np.uint64(40)).astype(np.uint16))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(some + first)), pa.array(digest.view(np.int64)), pa.array(sizes[some]),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in short], pa.binary())], ["id", "set", "n", "keys", "hashes"])


@lru_cache
def least_matches(similarity: float, tolerance: float) -> tuple[int, ...]:
    """For 0, STEP, 2*STEP, ... compared values, the matches under which a pair is dropped.

    The prior of the similarity is uniform; with m of n values equal its posterior is
    proportional to s^m (1-s)^(n-m).
    """
    s = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(0, HASHES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(s) + (n - m) * np.log1p(-s)
        mass = np.exp(logs - logs.max(axis=1, keepdims=True))
        odds = mass[:, s >= similarity].sum(axis=1) / mass.sum(axis=1)
        out.append(int(np.argmax(odds >= tolerance)))
    return tuple(out)


def survivors(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float, tolerance: float) -> np.ndarray:
    """Which pairs (a, b) of rows still may reach the similarity after all MinHash values."""
    left, same = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, least in enumerate(least_matches(similarity, tolerance)[1:]):
        part = slice(i * STEP, (i + 1) * STEP)
        same = same + (hashes[a[left], part] == hashes[b[left], part]).sum(axis=1)
        stay = same >= least
        left, same = left[stay], same[stay]
    return left


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut sorted batches so that no group of equal keys is divided."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[0].column(key)[0] != batch.column(key)[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _pairs(keys: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal keys in a sorted column, a bounded number at a time."""
    a, rows, shift, out, n = np.arange(len(keys)), len(keys), 0, [], 0
    while len(a):
        shift += 1
        a = a[a + shift < rows]
        a = a[keys[a] == keys[a + shift]]
        out.append((a, a + shift))
        n += len(a)
        if n >= most:
            yield tuple(map(np.concatenate, zip(*out)))
            out, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*out)))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least linked row of every row, for links between rows 0..n-1."""
    low = np.arange(n)
    while len(a):
        before = low.copy()
        np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
        low = low[low]
        if (low == before).all() and (low[a] == low[b]).all():
            break
    return low


def in_blocks(rows: DataFrame, group: str, order: str, block: int = BLOCK) -> DataFrame:
    """Give the rows of each group to tasks that together see every pair of rows.

    Adds ``task`` (a hash of the group and a pair of blocks) and ``side``.  A group
    of at most ``block`` rows is one task; a larger one is dealt into blocks, and
    every row goes to each pairing of its own block with another.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(order), F.col("_blocks")).cast("int")
    placed = (rows.join(sizes, group).withColumn("side", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return placed.withColumn("task", F.xxhash64(group, F.least("side", "_other"), F.greatest("side", "_other"))
                             ).drop("_blocks", "_other")


def _link_buckets(similarity: float, tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            ids = table.column("id").to_numpy()
            hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint16).reshape(-1, HASHES)
            low = np.arange(len(ids))
            for a, b in _pairs(table.column("task").to_numpy()):
                left = survivors(hashes, a, b, similarity, tolerance)
                low = _forest(np.concatenate([a[left], np.arange(len(ids))]), np.concatenate([b[left], low]), len(ids))
            linked = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[low[linked]])], ["a", "b"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column("text")):
            rest = batch.slice(first, len(sets))
            yield pa.RecordBatch.from_arrays(
                [*[rest.column(c) for c in ("id", "copies", "component")],
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "copies", "component", "shingles"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from 0/1 columns of the shingles that occur twice or more."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], column[part] - first] = 1
        common += held @ held.T
    return common


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            keys, ids, sides, copies = (table.column(c).to_numpy() for c in ("task", "id", "side", "copies"))
            shingles = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            found = []
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            for first, last in zip(starts, [*starts[1:], len(keys)]):
                sets, side = shingles[first:last], sides[first:last]
                size = np.array([len(s) for s in sets], np.float64)
                common = common_shingles(sets)
                near = common >= similarity * (size[:, None] + size - common) - 1e-6
                np.fill_diagonal(near, False)
                low = _forest(*np.nonzero(near), len(sets))
                if side.min() != side.max():  # pairs within a block are counted where it meets itself
                    near &= side[:, None] != side
                found.append((ids[first:last], ids[first:last][low], near.sum(axis=1), near @ copies[first:last]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["a", "b", "texts", "links"])
    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: its group, and how many documents and different texts it is similar to.

    ``class_id`` is the least id among the documents joined by chains of links;
    ``text_id`` the least id among those with the same shingles; ``n_links`` counts
    the other documents at or above the similarity, ``n_texts`` the different texts.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize(texts.mapInArrow(_sign, "id long, set long, n long, keys array<long>, hashes binary"))
    classes = signed.groupBy("set", "n").agg(F.min_by(F.struct("id", "keys", "hashes"), "id").alias("first"),
                                             F.count("id").alias("copies"))
    classes = materialize(classes.select("set", "n", "copies", "first.*"))
    keys = classes.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("id").alias("n")).where("n > 1").select("key")
    rows = in_blocks(keys.join(shared, "key"), "key", "id").select("id", "task").join(classes.select("id", "hashes"), "id")
    links = (rows.repartition("task").sortWithinPartitions("task", "id").select("task", "id", "hashes")
             .mapInArrow(_link_buckets(similarity, tolerance), "a long, b long"))
    members = materialize(components(links).join(classes.select(F.col("id").alias("node"), "copies"), "node")
                          .select(F.col("node").alias("id"), "copies", "component", F.xxhash64("node").alias("key")))
    likely = texts.withColumn("filter", key_filter(members, "key")).where(may_hold(F.col("filter"), F.xxhash64("id")))
    sets = likely.drop("filter").join(members.drop("key"), "id").mapInArrow(
        _sets, "id long, copies long, component long, shingles binary")
    checked = materialize(in_blocks(sets, "component", "id").repartition("task").sortWithinPartitions("task", "id")
                          .select("task", "side", "id", "copies", "shingles")
                          .mapInArrow(_verify(similarity), "a long, b long, texts long, links long"))
    groups = components(checked).select(F.col("node").alias("text_id"), F.col("component").alias("class_id"))
    counts = checked.groupBy(F.col("a").alias("text_id")).agg(F.sum("texts").alias("texts"), F.sum("links").alias("links"))
    named = (classes.select("set", "n", "copies", F.col("id").alias("text_id"))
             .join(groups, "text_id", "left").join(counts, "text_id", "left"))
    out = texts.select("id").join(signed.select("id", "set", "n").join(named, ["set", "n"]), "id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return out.select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "text_id", "id").alias("class_id"),
        F.coalesce("text_id", "id").alias("text_id"), (zero("links") + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        zero("texts").alias("n_texts"))


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents with one left of every group of near duplicates: the one with the least id."""
    known = docs.where(F.col(doc_id).isNotNull())
    others = near_duplicates(known, doc_id, **options).where(F.col(doc_id) != F.col("class_id")).select(doc_id)
    return docs.join(others, doc_id, "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates and its number of links."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
