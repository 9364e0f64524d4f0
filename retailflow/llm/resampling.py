"""Drawing the documents of a corpus that look most like a target text collection.

Every run of one to three words is a feature, hashed into a bucket.  A bucket's
gain is the logarithm of how much more of the target than of the corpus falls
into it; a document's weight is the sum of its features' gains.  Adding Gumbel
noise to the weights and taking the highest scores draws documents without
replacement in proportion to their importance.

1. Both collections are counted into a table of fixed size, one per task.
2. Documents are scored with the gains as one array.
3. The lowest drawn score is found by quickselect on the stored scores: random
   rows serve as pivots, all rows are counted on either side of them, and the
   search goes on between the two pivots that enclose it.
4. Only the drawn documents are sorted and ranked.

Defined results for odd input: a null or empty text has no features and weight
0, and too few words to be drawn; ties go to the smaller id, and rows without
an id come last; repeated ids are documents of their own; an empty corpus gives
an empty table; with an empty target, documents of rare features weigh most.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.checksums import LOWER, moved, runs, word_sums
from retailflow.llm.hashing import LETTERS, chunks, text_bytes
from retailflow.operators.keys import number_rows
from retailflow.sources.tables import materialize, table_path

PIVOTS = 24
LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Draw:
    """buckets and longest: of the features; percent: share of the eligible documents to draw."""

    buckets: int = 10_000
    longest: int = 3
    least_words: int = 20
    percent: int = 5
    seed: int = 42


def features(texts: pa.Array, draw: Draw) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, words per text, text of each feature, bucket of each feature), some texts at a time."""
    data, bounds = text_bytes(texts)
    for first, last in chunks(bounds):
        part = LOWER[data[bounds[first]:bounds[last]]]
        starts, ends, counts = runs(LETTERS[part], bounds[first:last + 1] - bounds[first])
        sizes, text = ends - starts, np.repeat(np.arange(last - first), counts)
        sums = word_sums(part, starts, ends)
        spaced = moved(np.full(len(sums), zlib.crc32(b" "), np.uint32), sizes) ^ sums
        found, owners, run = [sums], [text], sums
        for k in range(1, draw.longest):
            run = moved(run[:-1], sizes[k:] + 1) ^ spaced[k:]
            within = text[k:] == text[:len(text) - k]
            found.append(run[within])
            owners.append(text[:len(text) - k][within])
        yield first, counts, np.concatenate(owners), np.concatenate(found) % draw.buckets


def bucket_counts(texts: DataFrame, draw: Draw) -> np.ndarray:
    """Features of a one-column table of texts in each bucket; the result has a fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(draw.buckets, np.int64)
        for batch in batches:
            for *_, found in features(batch.column(0), draw):
                held += np.bincount(found, minlength=draw.buckets)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["bucket", "n"])

    out = np.zeros(draw.buckets)
    for bucket, n in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to fall into each bucket."""
    n = len(corpus)
    ratio = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gain: np.ndarray, draw: Draw):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, text, found in features(batch.column(1), draw):
                n = np.bincount(text, minlength=len(words))
                total = np.bincount(text, gain[found], len(words)).astype(np.int64)  # whole numbers, so exact
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(words)), pa.array(words), pa.array(n), pa.array(total)],
                    ["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel variate that depends on the id and the seed alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000.0 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def kth_row(rows: DataFrame, key: list[str], k: int) -> tuple[int, ...]:
    """The k-th smallest key (from 1) of stored rows, by distributed quickselect.

    ``key`` names columns of whole numbers that together are never null or repeated.
    """
    def before(row: tuple[int, ...]) -> Column:
        out = F.lit(False)
        for name, value in reversed(list(zip(key, row))):
            out = (F.col(name) < value) | ((F.col(name) == value) & out)
        return out

    inside, passed = rows.select(*key), 0
    for turn in itertools.count():
        picked = inside.orderBy(F.xxhash64(*key, F.lit(turn)), *key).limit(PIVOTS).collect()
        pivots = sorted(tuple(r) for r in picked)
        counts = inside.agg(*[F.count_if(before(p)) for p in pivots]).first()
        ranks = [passed + n + 1 for n in counts]  # a pivot itself is the only row equal to it
        if k in ranks:
            return pivots[ranks.index(k)]
        below = sum(r < k for r in ranks)
        if below:
            inside, passed = inside.where(~before(pivots[below - 1])), ranks[below - 1] - 1
        if below < len(pivots):
            inside = inside.where(before(pivots[below]))
    raise AssertionError


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw(), doc_id: str = "doc_id", text: str = "text",
             target_text: str = "text") -> DataFrame:
    """Every document's n_features, weight and score, and its rank if it is drawn."""
    gain = gains(bucket_counts(docs.select(text), draw), bucket_counts(target.select(target_text), draw))
    weighed = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        _weigh(gain, draw), "doc_id long, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), draw.seed))
                         .withColumn("_place", F.monotonically_increasing_id()))
    key = ["_down", "_id", "_place"]
    ordered = scored.withColumn("_down", -F.col("score")).withColumn("_id", F.coalesce("doc_id", F.lit(LAST_ID)))
    eligible = F.col("n_words") >= draw.least_words
    wanted = draw.percent * ordered.where(eligible).count() // 100
    columns = [F.col("doc_id").alias(doc_id), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = kth_row(ordered.where(eligible), key, wanted)
    drawn = eligible & (F.struct(*key) <= F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(key, last)]))
    ranked = number_rows(ordered.where(drawn), "rank", order_by=key)
    return ranked.select(*columns, "rank").union(
        ordered.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents scored by their likeness to the benchmark texts; a twentieth of them is drawn."""
    return resample(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
