import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from retailflow.llm import checksums, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def expected(docs, target, percent, least):
    hashed = lambda texts: Counter(zlib.crc32(g.encode()) % 10_000 for t in texts for g in grams(t)[1])
    s, t = hashed([d[1] for d in docs]), hashed(target)
    total_s, total_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows, able = [], []
    for doc_id, text in docs:
        words, found = grams(text)
        buckets = [zlib.crc32(g.encode()) % 10_000 for g in found]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
        if len(words) >= least:
            able.append(rows[-1])
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return rows


def test_sums_of_joined_words():
    words = [b"a", b"", b"x" * 31, b"y" * 32, b"z" * 33, b"w" * 70_000, "é漢".encode()]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    sums = checksums.word_sums(data, starts, ends)
    assert sums.tolist() == [zlib.crc32(w) for w in words]
    for i, a in enumerate(words):
        joined = checksums.moved(np.repeat(sums[i:i + 1], len(words)), ends - starts) ^ sums
        assert joined.tolist() == [zlib.crc32(a + b) for b in words]


def test_equals_plain_count(spark, rows):
    rng = np.random.default_rng(3)
    vocabulary = ["Red", "apple", "é漢", "2x", "the", "THE", "über-Alles", "a_b"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for i in range(300)]
    docs += [(7, docs[7][1]), (7, docs[7][1]), (None, "red apple " * 30), (None, None), (900, ""), (901, "!?"),
             (902, "The apple. " * 20_000)]
    target = ["red apple the apple", None, "w1 w2 w3 2X"]
    table = rows([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    like = rows([(t,) for t in target], "text string")
    for percent, least in ((5, 20), (60, 1), (100, 1), (0, 1)):
        got = resampling.resample(table, like, resampling.Draw(percent=percent, least_words=least))
        key = lambda r: tuple((v is None, v or 0) for v in r)
        assert sorted(map(tuple, got.collect()), key=key) == sorted(
            map(tuple, expected(docs, target, percent, least)), key=key)
    assert resampling.resample(table.limit(0), like).count() == 0
    assert resampling.resample(table, like.limit(0)).count() == len(docs)


def test_quickselect_finds_every_place(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    table = spark.range(200).selectExpr("id % 3 AS a", "id AS b")
    ordered = sorted((i % 3, i) for i in range(200))
    for k in (1, 2, 67, 100, 199, 200):
        assert resampling.kth_row(table, ["a", "b"], k) == ordered[k - 1]
