"""Packing documents into training windows that each hold the wanted mixture of sources.

Every source is a queue of documents.  For each window a source earns tokens in
proportion to its share; queues are served in turn with what they have earned,
and what is not served is owed to them in later windows.  A queue waits until it
may place ``least`` tokens, so that documents are not cut into slivers.

1. Documents are turned into ids and stored, numbered by their place in their
   source's queue.
2. Queues are dealt to groups of windows in step with their shares.  What a
   source earned but did not get in one group is carried to the next, so no task
   depends on another one's result.
3. Each group fills its windows.  Its last tokens go to windows whose sizes are
   powers of two, so no window needs padding.

Defined results for odd input: a null or empty text is one separator; documents
without a source share a queue with those of an empty one; an empty table packs
into nothing; repeated ids, and rows without an id, are packed as separate documents.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailflow.sources.tables import materialize, table_path

RANKS = "byte_bpe_50k.tiktoken"  # the vocabulary of byte_bpe_50k.json in the form that encodes fastest
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
SEPARATOR = 1  # the id that ends every document
SEGMENT = 1 << 16  # ids stored in one row
STORED = pa.schema([("doc_id", pa.int64()), ("queue", pa.string()), ("doc_tokens", pa.int64()), ("start", pa.int64()),
                    ("length", pa.int64()), ("part", pa.int64()), ("place", pa.int64()), ("ids", pa.binary())])


@dataclass(frozen=True)
class Mixture:
    """How windows are filled.

    targets: wanted share of tokens by source; sources that it leaves out form one
    queue that shares what is left of 1.  By default every source keeps its own share
    of the corpus, which holds to the last window.  With other targets a source runs
    dry at some point, and the rest then share its place.
    """

    window: int = 2048
    least: int = 64
    group_windows: int = 2048
    targets: dict[str, float] | None = None


@lru_cache
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _encode(path: str, named: frozenset[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, placed = encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, source, text in zip(*[batch.column(i) for i in range(3)]):
                queue = source.as_py() or ""
                queue = queue if named is None or queue in named else ""
                ids = np.append(tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all"), SEPARATOR)
                for start in range(0, len(ids), SEGMENT):
                    some = ids[start:start + SEGMENT]
                    rows.append((doc_id.as_py(), queue, len(ids), start, len(some), part, placed[queue],
                                 some.astype("<u2" if tokenizer.n_vocab <= 1 << 16 else "<u4").tobytes()))
                    placed[queue] += len(some)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), STORED)], schema=STORED)
    return run


def phases(totals: dict[str, int], targets: dict[str, float], group_tokens: int) -> list[tuple[str, int, int, int, int]]:
    """(queue, first group, groups, first token, tokens) while the same queues still hold tokens."""
    out, group, taken = [], 0, dict.fromkeys(totals, 0)
    while live := {q: n - taken[q] for q, n in totals.items() if n > taken[q]}:
        share = {q: targets.get(q, max(0.0, 1 - sum(targets.values())) if q == "" else 0.0) for q in live}
        whole = sum(share.values())
        if not whole:
            share, whole = live, sum(live.values())
        span = min(live[q] * whole / share[q] for q in live if share[q])
        groups = max(1, round(span / group_tokens))
        for q, n in live.items():
            due = span * share[q] / whole
            got = n if due > n - 1 else int(due)
            if got:
                out.append((q, group, groups, taken[q], got))
            taken[q] += got
        group += groups
    return out


def _deal(stored: DataFrame, mixture: Mixture) -> DataFrame:
    """Give every stored piece its place in its queue and cut it where a group of windows ends."""
    counts = stored.groupBy("queue", "part").agg(F.sum("length").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = counts.groupBy("queue").agg(F.sum("n").alias("tokens"))
    group_tokens = mixture.window * mixture.group_windows
    if mixture.targets is None:
        every = counts.agg(F.sum("n")).first()[0] or 0
        plan = totals.select("queue", F.lit(0).cast("long").alias("first_group"),
                             F.lit(max(1, round(every / group_tokens))).cast("long").alias("groups"),
                             F.lit(0).cast("long").alias("first_token"), "tokens")
    else:  # one queue for each target and one for the rest
        held = phases({r.queue: r.tokens for r in totals.collect()}, mixture.targets, group_tokens)
        plan = stored.sparkSession.createDataFrame(
            held, "queue string, first_group long, groups long, first_token long, tokens long")
    # Stored, so that its size is known and the ids are only shuffled to their groups if it is large.
    lookup = materialize(offsets.join(plan, "queue"))
    # In its phase a queue has given groups 0..g-1 its share of tokens, rounded down to whole turns.
    exact = lambda e: F.expr(e).cast("long")
    least, begin, end = mixture.least, F.col("begin"), F.col("end")
    given = lambda g: (f"CASE WHEN {g} >= groups THEN tokens ELSE "
                       f"(CAST({g} AS DECIMAL(19,0)) * tokens DIV groups) DIV {least} * {least} END")
    group_of = lambda at: exact(f"LEAST(groups - 1, (CAST({at} DIV {least} * {least} + {least} AS DECIMAL(19,0)) * groups - 1) DIV tokens)")
    placed = (stored.join(lookup, ["queue", "part"]).withColumn("at", F.col("before") + F.col("place"))
              .where("at < first_token + tokens AND at + length > first_token")
              .withColumn("begin", F.greatest(F.lit(0), F.col("at") - F.col("first_token")))
              .withColumn("end", F.least("tokens", F.col("at") + F.col("length") - F.col("first_token")))
              .withColumn("g", F.explode(F.sequence(group_of("begin"), group_of("(end - 1)"))))
              .withColumn("from", F.greatest(begin, exact(given("g")))).withColumn("to", F.least(end, exact(given("(g + 1)")))))
    skipped = F.col("from") + F.col("first_token") - F.col("at")
    width = F.expr("length(ids) DIV length")
    owed = F.expr("CAST(g AS DOUBLE) * tokens / groups") - exact(given("g"))
    return placed.where(F.col("to") > F.col("from")).select(
        (F.col("first_group") + F.col("g")).alias("group"), "queue", (F.col("from") + F.col("first_token")).alias("at"),
        owed.alias("owed"), "doc_id", "doc_tokens", (F.col("start") + skipped).alias("start"),
        (F.col("to") - F.col("from")).alias("length"),
        F.substring("ids", (skipped * width + 1).cast("int"), ((F.col("to") - F.col("from")) * width).cast("int")).alias("ids"))


def rooms(tokens: int, window: int) -> list[int]:
    """Sizes of the windows for so many tokens: full ones, then powers of two."""
    full, rest = divmod(tokens, window)
    return [window] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def serve(sizes: list[int], owed: list[float], windows: list[int], least: int) -> list[tuple[int, int, int]]:
    """Deficit round-robin: (queue, tokens, window) of every turn, until all queues are empty."""
    left, due, total, turns, at = list(sizes), list(owed), sum(sizes), [], 0
    for window, room in enumerate(windows):
        due = [d + n * room / total for d, n in zip(due, sizes)]
        waited = 0
        while room:
            if waited < len(left):
                queue, at = at, (at + 1) % len(left)
                n = min(left[queue], room, int(due[queue]))
                if n < min(least, max(left[queue], 1)):
                    waited += 1
                    continue
            else:  # nobody has earned a turn: the queue that is owed most goes ahead
                queue = max((q for q, n in enumerate(left) if n), key=due.__getitem__)
                n = min(left[queue], room, max(least, int(due[queue])))
            waited = 0
            turns.append((queue, n, window))
            left[queue] -= n
            due[queue] -= n
            room -= n
    return turns


def _fill(window: int, least: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["queue", "at"])
        length = rows["length"].to_numpy()
        ids = np.concatenate([np.frombuffer(raw, f"<u{len(raw) // n}") for raw, n in zip(rows["ids"], length)])
        queues = rows.groupby("queue", sort=True).agg(n=("length", "sum"), owed=("owed", "first"))
        sizes = rooms(len(ids), window)
        queue, n, where = np.array(serve(queues["n"].tolist(), queues["owed"].tolist(), sizes, least)).T
        placed = np.cumsum(n) - n
        order = np.argsort(queue, kind="stable")  # turns, queue by queue, as the ids stand
        turn_at, row_at = np.cumsum(n[order]) - n[order], np.cumsum(length) - length
        cuts = np.union1d(turn_at, row_at)
        size = np.diff(np.append(cuts, len(ids)))
        turn, row = order[np.searchsorted(turn_at, cuts, "right") - 1], np.searchsorted(row_at, cuts, "right") - 1
        at = placed[turn] + cuts - turn_at[np.searchsorted(turn_at, cuts, "right") - 1]
        raw = ids.astype("<u4").tobytes()
        held = rows.iloc[row]
        return pd.DataFrame({
            "doc_id": held["doc_id"], "start": held["start"].to_numpy() + cuts - row_at[row], "length": size,
            "ids": [raw[4 * a:4 * (a + s)] for a, s in zip(cuts.tolist(), size.tolist())], "doc_tokens": held["doc_tokens"],
            "sequence_id": (int(rows["group"].iloc[0]) << 32) + where[turn],
            "offset": at - (np.cumsum(sizes) - sizes)[where[turn]], "source": held["queue"]})
    return run


def pack_mixture(docs: DataFrame, mixture: Mixture = Mixture(), ranks: str | None = None, doc_id: str = "doc_id",
                 text: str = "text", source: str = "source") -> DataFrame:
    """Every piece of every document: its ids (little-endian, 32 bits each) and its place in a window."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    named = None if mixture.targets is None else frozenset(mixture.targets)
    stored = materialize(docs.select(F.col(doc_id).cast("long"), F.col(source).cast("string"), F.col(text)).mapInArrow(
        _encode(path, named), from_arrow_schema(STORED)))
    dealt = _deal(stored, mixture)
    return dealt.groupBy("group").applyInPandas(
        _fill(mixture.window, mixture.least), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                              "sequence_id long, offset long, source string")


def mixed_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents in windows of 2048 tokens that each hold the corpus's mixture of sources."""
    pieces = pack_mixture(spark.read.parquet(table_path(root, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")
