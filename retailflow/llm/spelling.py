"""Spelling variants: words one edit apart, and the commoner form each one leads to.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  A word's form is its commonest near word, if that one is at least
``ratio`` times as common; following forms to the end gives the word's root.

1. Tasks count words with their own tables before anything is shuffled.
2. One edit leaves either the first or the second half of a word as it was.  So
   words of adjacent lengths that share a half meet in a block, and no near pair
   is missed.  A block of any size is dealt into tiles that are compared in
   different tasks.
3. In a tile, one matrix product of letter counts gives all squared distances.
   An edit moves the counts by at most two; pairs within that are compared
   letter by letter.

Defined results for odd input: null and empty texts have no words; an empty
table has none either; repeated rows count again; letters are ASCII and Latin-1
letters, and only A-Z count as a-z.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.checksums import LOWER, moved, runs, word_sums
from retailflow.llm.hashing import chunks, text_bytes
from retailflow.sources.tables import materialize, table_path

ASCII_LETTERS = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])
LATIN = 0xC3  # first byte of the characters U+00C0 to U+00FF
CHANGE = 97
TILE = 256  # rows that small blocks are gathered up to
BLOCK = 1024  # rows of one block in a tile
BIN_ROWS = 20_000


@dataclass(frozen=True)
class Rules:
    """Which words count, and how much commoner a form must be."""

    least_length: int = 5
    least_count: int = 3
    ratio: int = 2


def _count(least_length: int, change: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [zlib.crc32(f"{i or ''}:".encode()) for i in batch.column(0).to_pylist()]
            data, bounds = text_bytes(batch.column(1))
            for first, last in chunks(bounds):
                part = LOWER[data[bounds[first]:bounds[last]]]
                latin = part == LATIN
                held = ASCII_LETTERS[part] | latin
                held[1:] |= latin[:-1]
                starts, ends, counts = runs(held, bounds[first:last + 1] - bounds[first])
                sizes = ends - starts
                before = np.concatenate([[0], np.cumsum(latin)])
                length = sizes - (before[ends] - before[starts])
                keep, changed = length >= least_length, []
                if change:
                    name = np.repeat(np.array(names[first:last], np.uint32), counts)
                    sums = moved(name, sizes) ^ word_sums(part, starts, ends)
                    hit = sums % change == 0
                    keep &= ~hit
                    for i in np.flatnonzero(hit & (length > least_length)):
                        word, k = part[starts[i]:ends[i]].tobytes().decode(), int(sums[i] % length[i])
                        changed.append(word[:k] + word[k + 1:])
                letters = part[held][np.repeat(keep, sizes)]
                offsets = np.concatenate([[0], np.cumsum(sizes[keep])])
                words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
                found = pc.value_counts(pa.concat_arrays([words, pa.array(changed, pa.large_string())]))
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])
    return run


def count_words(docs: DataFrame, rules: Rules = Rules(), doc_id: str = "doc_id", text: str = "text",
                change: int | None = None) -> DataFrame:
    """Words and their number of occurrences.

    With ``change``, about one word in so many loses a letter, picked by a
    checksum of the document's id and the word; it shows how well variants are found.
    """
    return (docs.select(F.col(doc_id).cast("string"), F.col(text)).mapInArrow(
        _count(rules.least_length, change), "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rules.least_count))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Letters of each row of code points, counted; zeros are padding."""
    letters, columns = np.unique(codes, return_inverse=True)
    out = np.zeros((len(codes), len(letters)), np.float32)
    np.add.at(out, (np.repeat(np.arange(len(codes)), codes.shape[1]), columns.reshape(-1)), 1)
    return out[:, letters != 0]


def near_pairs(words: list[str], task: np.ndarray, short: np.ndarray, side: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Rows (i, j) of near words in the same task, found through the distances of their letter counts.

    Words of ``short`` or one more letters meet; ``half`` says whether the first (0)
    or the second (1) half is shared.  Pairs that share both belong to the first.
    """
    length = np.array([len(w) for w in words])
    codes = np.array(words).view(np.uint32).reshape(len(words), -1)
    counts = letter_counts(codes)
    square = (counts ** 2).sum(axis=1)
    close = square[:, None] + square - 2 * (counts @ counts.T) <= 2.5
    long = length > short
    close &= (task[:, None] == task) & ~long[:, None]
    i, j = np.nonzero(close)
    # Words of a divided block are compared within a part only where it meets itself.
    once = (long[j] | (i < j)) & ((side[i, 1] == 0) | (side[i, 0] != side[j, 0]))
    i, j = i[once], j[once]
    a, b = codes[i], codes[j]
    place = np.arange(codes.shape[1])
    inside = place < length[i][:, None]
    differ = (a != b) & inside
    lead = np.where(differ.any(axis=1), differ.argmax(axis=1), length[i])  # equal letters from the start
    shifted = (a != np.pad(b, ((0, 0), (0, 1)))[:, 1:]) & inside
    tail = np.where(shifted.any(axis=1), codes.shape[1] - shifted[:, ::-1].argmax(axis=1), 0)
    near = np.where(long[j], tail <= lead, differ.sum(axis=1) == 1)
    near &= (half[i] == 0) | (lead < short[i] // 2)
    return np.stack([i[near], j[near]], axis=1)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["short", "task", "word"])
    task, short, half = (rows[c].to_numpy() for c in ("task", "short", "half"))
    side, words, n = rows[["side", "split"]].to_numpy(), rows["word"].to_list(), rows["n"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (task[1:] != task[:-1]) | (short[1:] != short[:-1])]))
    found, first = [np.zeros((0, 2), np.int64)], 0
    while first < len(words):
        last = int(np.searchsorted(starts, first + TILE, "right")) - 1  # whole blocks of about a tile
        if starts[last] <= first:
            last += 1
        last = int(starts[last]) if last < len(starts) and len(words) - first > TILE else len(words)
        part = slice(first, last)
        found.append(first + near_pairs(words[part], task[part], short[part], side[part], half[part]))
        first = last
    pairs = np.concatenate(found)
    a, b = np.concatenate([pairs, pairs[:, ::-1]]).T
    names = np.array(words, object)
    return pd.DataFrame({"word": names[a], "near": names[b], "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every near pair of a stored table (word, n), both ways round."""
    short = F.col("short")
    halves = words.withColumn("short", F.explode(F.array(F.length("word"), F.length("word") - 1))).select(
        "word", "n", "short", F.posexplode(F.array(
            F.expr("left(word, short div 2)"), F.expr("right(word, short - short div 2)"))).alias("half", "piece"))
    key = ["short", "half", "piece"]
    sizes = halves.groupBy(*key).agg(F.count("n").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    placed = (halves.join(sizes, key).withColumn("_blocks", blocks)
              .withColumn("side", F.pmod(F.xxhash64("word"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    task = F.xxhash64(*key, F.least("side", "_other"), F.greatest("side", "_other"))
    bins = max(1, words.count() * 2 // BIN_ROWS)
    dealt = placed.select("word", "n", short, "half", "side", (F.col("side") != F.col("_other")).cast("int").alias("split"),
                          task.alias("task")).withColumn("bin", F.pmod("task", F.lit(bins)))
    return dealt.groupBy("bin").applyInPandas(_compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for a table (word, form): forms followed to the last.

    Each pass doubles the steps taken; counts grow along a chain, so chains are short.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        now = materialize(now.select("word", "root").join(further, "root", "left")
                          .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def group_variants(words: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every word of a table (word, n) with its form and root, and how many near words it has."""
    words = materialize(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))  # the commonest, then the first in order
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= rules.ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))
    last = roots(found.where("form IS NOT NULL"))
    return found.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The corpus's words with their commoner spellings; one word in 97 has lost a letter beforehand."""
    return group_variants(count_words(spark.read.parquet(table_path(root, "documents")), change=CHANGE))
