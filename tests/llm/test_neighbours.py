import os
import re

import numpy as np

from retailflow.llm import components, neighbours


def shingles(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def brute(docs):
    """Number of other documents with Jaccard similarity of at least 0.8, and groups by chains of links."""
    sets = {i: shingles(t) for i, t in docs}
    links = {i: [j for j, t in sets.items() if i != j and s and t and len(s & t) >= 0.8 * len(s | t)] for i, s in sets.items()}
    label = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in label:
                label[j] = i
                todo += links[j]
    return {i: (label[i], len(links[i])) for i in sets}


def result(df):
    return {r.doc_id: (r.class_id, r.n_links) for r in df.collect()}


def test_equals_all_pairs(rows):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 4))
    docs = [(i, None) for i in (900, 901)] + [(902, ""), (903, "one two"), (904, "One, two!"), (905, "..."), (906, "...")]
    for base in range(12):
        words = [word() for _ in range(rng.integers(30, 200))]
        for copy in range(rng.integers(1, 12)):
            own = [word() if rng.random() < 0.015 else w for w in words]
            docs.append((base * 20 + copy, " ".join(own)))
    got = neighbours.near_duplicates(rows([(i, t, "x") for i, t in docs], "doc_id long, text string, id string"))
    assert result(got) == brute(docs)


def test_equals_all_pairs_on_stored_documents(spark, tiny):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tiny, "documents.parquet")).collect()]
    assert result(neighbours.similar_documents(spark, tiny)) == brute(docs)


def test_groups_larger_than_a_block(spark, rows, monkeypatch):
    words = [f"w{i}" for i in range(150)]
    docs = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(60)]
    split = neighbours.in_blocks
    monkeypatch.setattr(neighbours, "in_blocks", lambda *a: split(*a, block=16))
    assert result(neighbours.near_duplicates(rows(docs, "doc_id long, text string"))) == brute(docs)


def test_keep_one_each_and_empty(rows):
    docs = rows([(3, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in neighbours.keep_one_each(docs).collect()) == [1, 2]
    assert neighbours.keep_one_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(rows):
    links = rows([(i, i + 1) for i in range(40)] + [(101, 100), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_rows_without_an_id_stay(rows):
    docs = rows([(None, "one two three four five six"), (None, "one two three four five six"), (1, "one two three four five six"),
                 (2, "one two three four five six")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in neighbours.keep_one_each(docs).collect()) == [0, 0, 1]
