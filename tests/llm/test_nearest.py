import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import nearest


def brute(table, k=20):
    """The k best candidates of each query by double-precision inner product."""
    rows = [(r.vec_id, np.array(r.embedding, np.float64)) for r in table.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, x = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            score = (x * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


def test_recall_and_order(spark, tiny):
    root = os.path.join(os.path.dirname(tiny), "sf0.1")
    want, got = brute(spark.read.parquet(os.path.join(root, "embeddings.parquet"))), {}
    for r in nearest.nearest_embeddings(spark, root).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert got.keys() == want.keys()
    hits = 0
    for q, rows in got.items():
        assert [r[0] for r in rows] == list(range(1, 21)) and rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        hits += len({r[1] for r in rows} & {i for i, _ in want[q]})
    assert hits / (20 * len(want)) >= 0.9


@pytest.mark.parametrize("block", [3, 8192])
def test_small_tables_with_odd_rows_are_searched_whole(rows, block):
    rng = np.random.default_rng(2)
    data = [(i, rng.normal(size=4).tolist(), 0) for i in range(30)] + [(i, [1.0, 0.0, 0.0, 0.0], 0) for i in range(30, 70)]
    odd = [(100, None, 0), (120, [0.0] * 4, 0), (140, [1.0, None, 0.0, 0.0], 0), (160, [float("nan"), 1.0, 1.0, 1.0], 0), (180, [1.0], 0)]
    table = rows(data + odd, "vec_id long, embedding array<float>, rank int")
    found = nearest.nearest(table, table.where(F.col("vec_id") % 20 == 0), settings=nearest.Settings(block=block)).collect()
    want = brute(table.where("vec_id < 100"))
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(q, n + 1, i) for q, c in want.items() for n, (i, _) in enumerate(c)}
    assert nearest.nearest(table.limit(0), table).count() == 0
    few = table.where("vec_id < 5")
    assert nearest.nearest(few, few.where("vec_id = 0")).count() == 4
