import os

import pytest
from pyspark.sql import functions as F

from retailflow.llm import quality


@pytest.fixture(scope="module")
def tables(spark, tiny):
    root = os.path.join(os.path.dirname(tiny), "sf0.1")
    return [spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("documents", "labels")]


def test_held_out_accuracy(tables):
    docs, labels = tables
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = quality.judge(docs, labels.where(~held)).join(labels.where(held).withColumnRenamed("quality", "good"), "doc_id")
    n, right, kept, clean = judged.agg(
        F.count("keep"), F.sum((F.col("keep") == ((F.col("good") == 1) & (F.col("toxic") == 0))).cast("int")),
        F.sum((F.col("keep") & (F.col("good") == 1) & (F.col("toxic") == 0)).cast("int")),
        F.sum(((F.col("good") == 1) & (F.col("toxic") == 0)).cast("int"))).first()
    assert n > 800 and right / n > 0.97 and kept / clean > 0.98, (n, right, kept, clean)


def test_small_sections_shrink_toward_their_site(rows):
    data = [("a", "x", 0.9)] * 200 + [("a", "y", 0.0)] + [("b", "x", 0.1)] * 200
    got = {(r.site, r.part): r.rate for r in quality.site_rates(
        rows(data, "site string, part string, quality double"), "site", "part", "quality").collect()}
    assert got["a", "x"] > 0.85 and got["b", "x"] < 0.15 and 0.05 < got["a", "y"] < 0.9


def test_odd_rows(rows):
    # Made-up labels: the word "vile" marks abuse, symbols mark poor writing.
    good = [(i, f"a plain calm text number {i} about rivers and hills", None, None, 1) for i in range(40)]
    bad = [(100 + i, "#$% @@ || && %%% ||", "s", "en", 2) for i in range(40)]
    vile = [(200 + i, f"a vile text number {i} about rivers and hills", "s", None, 3) for i in range(40)]
    docs = rows([*good, *bad, *vile, (300, None, "s", "en", 0), (301, "", None, "en", 0)],
                "doc_id long, text string, source string, lang string, words int")
    labels = rows([(r[0], int(r[4] != 2), int(r[4] == 3)) for r in good + bad + vile], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))
    with pytest.raises(ValueError):
        quality.judge(docs, labels.limit(0))
    clashing = docs.withColumns({"quality": F.lit("x"), "toxic": F.lit(1), "doc_id": F.expr("nullif(doc_id, 100)")})
    kept = quality.keep_good(clashing, labels)
    assert kept.columns == clashing.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, *range(40)]  # the nameless row stays
    assert quality.keep_good(docs.limit(0), labels).count() == 0 == quality.judge(docs.limit(0), labels).count()
