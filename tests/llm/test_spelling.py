import re
import zlib
from collections import Counter

import numpy as np

from retailflow.llm import spelling


def plain_counts(docs, change, least):
    counts = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % change == 0:
                k = h % len(word)
                word = word[:k] + word[k + 1:]
            if len(word) >= 5:
                counts[word] += 1
    return {w: n for w, n in counts.items() if n >= least}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    out = {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[w] = (form, n, len(near), form and counts[form])
    rows = set()
    for w, (form, *rest) in out.items():
        last = w
        while out[last][0]:
            last = out[last][0]
        rows.add((w, form, last, *rest))
    return rows


def test_counts_and_groups_equal_plain_ones(spark, rows, monkeypatch):
    rng = np.random.default_rng(5)
    stems = ["garden", "gardens", "gardén", "harden", "aaaaa", "aaaaaa", "baaaaa", "États", "listen", "silent", "ÀÿÀÿÀÿ",
             "colour", "color", "coloured"]
    stems += ["".join(rng.choice(list("abé"), rng.integers(4, 8))) for _ in range(150)]
    docs = [(int(i), " ".join(rng.choice(stems, 60))) for i in range(60)]
    docs += [(5, docs[5][1]), (None, "garden GARDEN 7garden×garden÷x"), (70, None), (71, ""), (72, "é" * 3000 + " colour" * 900)]
    table = rows([(*d, "x") for d in docs], "doc_id long, text string, word string").repartition(4)
    counts = plain_counts(docs, 5, 3)
    words = spelling.count_words(table, change=5)
    assert {r.word: r.n for r in words.collect()} == counts
    for block in (1024, 7):
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = [tuple(r) for r in spelling.group_variants(words).collect()]
        assert len(got) == len(counts)
        assert set(got) == expected(counts)
    assert spelling.group_variants(spelling.count_words(table.limit(0))).count() == 0
