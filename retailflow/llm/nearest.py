"""Approximate nearest neighbours over learned partitions.

1. On a bounded sample, the graph of nearest neighbours is cut into parts of
   equal size with few edges between them.
2. A small classifier learns to tell a vector's part from the vector alone.
3. Every vector is stored under its most probable part.  A query visits its most
   probable parts and ranks all vectors there by their exact inner product.

Parts are searched in blocks of rows and queries, so neither a crowded part nor
a popular query has to fit into one task.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite numbers take no part, nor do those of another length than most;
equal scores rank by smaller id; a query gets all candidates if there are
fewer than asked for; repeated ids are separate vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.sources.tables import materialize, table_path


@dataclass(frozen=True)
class Settings:
    """fit_rows: vectors in the sample that the partition is learned on;
    part_rows: sample vectors per part; neighbours: edges per vector in the graph;
    recall: share of the true neighbours that queries should find; as many parts are visited
    as sample vectors held out of the fit need for it; block: rows or queries compared at once."""

    fit_rows: int = 8_000
    part_rows: int = 500
    neighbours: int = 10
    recall: float = 0.95
    block: int = 8_192


def usable(vector) -> F.Column:
    """Whether a vector can be compared: finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row, by inner product."""
    out = []
    for a in range(0, len(x), 256):
        scores = x[a:a + 256] @ x.T
        scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for every row: few edges between parts, and no part much larger than another.

    Rows start near seeds and then move to the part that holds most of their
    neighbours, the surest first, as long as it has room.
    """
    most = int(np.ceil(1.05 * len(x) / parts))
    seeds = x[np.random.default_rng(0).choice(len(x), parts, replace=False)]
    part = None
    for _ in range(rounds):
        near = x @ seeds.T
        if part is None:
            wish = near
        else:
            held = np.zeros((len(x), parts))
            np.add.at(held, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
            wish = held + 0.5 * held[graph].mean(axis=1) + near / (np.abs(near).max() + 1e-12)
        best = np.sort(wish, axis=1)
        room, part = np.full(parts, most), np.empty(len(x), np.int64)
        for i in np.argsort(best[:, -2] - best[:, -1]) if parts > 1 else range(len(x)):
            free = np.where(room > 0, wish[i], -np.inf)
            part[i] = np.argmax(free)
            room[part[i]] -= 1
        seeds = np.stack([x[part == p].mean(axis=0) if (part == p).any() else seeds[p] for p in range(parts)])
        seeds /= np.linalg.norm(seeds, axis=1, keepdims=True) + 1e-12
    return part


def fit_router(x: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier of the parts where a vector's neighbours lie."""
    goal = np.zeros((len(x), parts))
    np.add.at(goal, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
    goal = 0.5 * goal + 0.5 * np.eye(parts)[part]
    rows = np.column_stack([x, np.ones(len(x))])
    weights, first, second = (np.zeros((rows.shape[1], parts)) for _ in range(3))
    for t in range(1, steps + 1):
        slope = rows.T @ (_softmax(rows @ weights) - goal) / len(x) + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.2 * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return weights


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def parts_to_visit(x: np.ndarray, held_out: int, weights: np.ndarray, settings: Settings) -> int:
    """Parts that the last ``held_out`` rows must visit to find the wanted share of their neighbours."""
    odds = np.column_stack([x, np.ones(len(x))]) @ weights
    place = np.argsort(np.argsort(-odds[-held_out:], axis=1), axis=1)
    near = neighbour_graph(x, 2 * settings.neighbours)[-held_out:]
    need = np.sort(np.take_along_axis(place, odds.argmax(axis=1)[near], axis=1).ravel())
    return int(need[int(np.ceil(settings.recall * len(need))) - 1]) + 1


def learn(sample: np.ndarray, settings: Settings = Settings()) -> tuple[np.ndarray, int]:
    """Router weights learned on sample vectors, one column per part, and how many parts a query visits."""
    x = _unit(sample)
    held_out = len(x) // 5
    fitted = x[:len(x) - held_out]
    parts = max(1, len(fitted) // settings.part_rows)
    if parts == 1:
        return np.zeros((x.shape[1] + 1, 1)), 1
    graph = neighbour_graph(fitted, settings.neighbours)
    weights = fit_router(fitted, graph, balanced_parts(fitted, graph, parts), parts)
    return weights, parts_to_visit(x, held_out, weights, settings)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _route(weights: np.ndarray, visited: int):
    """Each vector once for each of its most probable parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(_vectors(batch.column("vector")))
            ranked = np.argsort(-(np.column_stack([x, np.ones(len(x))]) @ weights), axis=1, kind="stable")[:, :visited]
            rows = batch.take(pa.array(np.repeat(np.arange(len(x)), ranked.shape[1])))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ranked.ravel().astype(np.int32))], ["id", "vector", "part"])
    return run


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, id, score) of the k best rows of each query; a row is no candidate for its own id."""
    out = []
    for q, vector, rough in zip(query_ids, queries, queries @ rows.T):
        rough = np.where(ids == q, -np.inf, rough)
        if len(rough) > k:  # near ties stay in until their scores are summed alike
            line = np.partition(rough, len(rough) - k)[len(rough) - k]
            near = np.flatnonzero(rough >= line - 1e-9 * max(1.0, abs(line)))
        else:
            near = np.arange(len(rough))
        near = near[ids[near] != q]
        score = (rows[near] * vector).sum(axis=1)
        order = np.lexsort((ids[near], -score))[:k]
        out.append((np.full(len(order), q), ids[near][order], score[order]))
    return [np.concatenate(c) for c in zip(*out)]


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not rows.num_rows or not queries.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int64(), pa.float64()))})
        side = lambda t: (t.column("id").to_numpy(), _vectors(t.column("vector").combine_chunks()))
        return pa.table(dict(zip(names, best_in_block(*side(rows), *side(queries), k))))
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            settings: Settings = Settings()) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score."""
    def pick(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
                         ).where(usable(F.col("vector")))

    all_rows, asked = pick(vectors), pick(queries)
    length = all_rows.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    all_rows, asked = (df.where(F.size("vector") == length) for df in (all_rows, asked))
    drawn = all_rows.orderBy(F.xxhash64("id"), "id").limit(settings.fit_rows).select("vector").toArrow()
    sample = _vectors(drawn.column(0).combine_chunks()) if drawn.num_rows else np.ones((1, length))
    weights, visited = learn(sample, settings)
    schema = "id long, vector array<double>, part int"
    stored = materialize(all_rows.mapInArrow(_route(weights, 1), schema))
    sizes = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.count("id").alias("n")).collect()}  # a row per part
    # Visit so many parts that even the smallest of them hold enough candidates.
    parts, total = weights.shape[1], np.cumsum(sorted(sizes.get(p, 0) for p in range(weights.shape[1])))
    visited = min(parts, max(visited, int(np.searchsorted(total, k + 1)) + 1))
    sent = materialize(asked.mapInArrow(_route(weights, visited), schema))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("id") / settings.block).cast("int").alias(name))

    grid = blocks(stored, "row_blocks").join(blocks(sent, "query_blocks"), "part")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(F.broadcast(grid), "part")  # a row per part
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("part", "row_blocks", "query_blocks", "id", "vector"))

    key = ["part", "row_blocks", "query_blocks"]
    found = (dealt(stored, "row_blocks", "query_blocks").groupBy(*key)
             .cogroup(dealt(sent, "query_blocks", "row_blocks").groupBy(*key))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    return nearest(table, table.where(F.col("vec_id") % 20 == 0))
