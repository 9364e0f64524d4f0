import hashlib
import os
from collections import Counter

import numpy as np

from retailflow.llm import repeats


def brute(docs):
    """Every document's removed bytes, by counting all strings of 200 bytes."""
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(b[p:p + 200] for b in data.values() for p in range(len(b) - 199))
    out = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - 199):
            if seen[b[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-1]])[:-1]).sum())
        out[i] = (len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_equals_counting_every_string(spark, rows, tmp_path):
    rng = np.random.default_rng(3)
    text = lambda n: "".join(rng.choice(list("abcdefé 漢"), n))
    shared, long_one = text(260), text(3000)
    docs = [None, "", text(199), "a" * 700, "ab" * 400, "x" * 199 + "y", shared, "p" + shared, shared + text(300),
            text(90) + shared[:205] + text(50) + shared[30:] + text(10), shared[:190], long_one, long_one,
            long_one[:1500] + "!" + long_one[1500:], text(40) + long_one[700:1900], "z" * 199, "z" * 199,
            shared[:150] + text(20) + shared[130:]]
    docs = list(enumerate(docs))
    rows([(i, t, 0) for i, t in docs], "doc_id long, text string, kept int").write.parquet(str(tmp_path / "documents.parquet"))
    assert result(repeats.unrepeated_documents(spark, str(tmp_path))) == brute(docs)
    assert repeats.remove_repeats(rows([], "doc_id long, text string")).count() == 0


def test_equals_counting_on_stored_documents(spark, tiny):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tiny, "documents.parquet")).collect()]
    assert result(repeats.unrepeated_documents(spark, tiny)) == brute(docs)


def test_multikey_quicksort_orders_like_bytes():
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 2, (500, 24)).astype(np.uint8)
    rows[:, :14] = 1
    order = repeats.multikey_quicksort(rows)
    assert [bytes(r) for r in rows[order]] == sorted(bytes(r) for r in rows)


def test_rows_without_an_id_are_kept_whole(rows):
    docs = rows([(None, "ab" * 300), (None, "ab" * 300), (1, "xyz" * 100)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in repeats.remove_repeats(docs).collect()) == [
        (0, 600, 600), (0, 600, 600), (1, 300, 0)]
