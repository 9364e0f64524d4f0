import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailflow.llm import mixture

TEXTS = [None, "", " \n\t ", "It's a TEST, isn't it?\n\n  Yes no", "é é ́x 漢字 🙂🙂 don't", "<|endoftext|> a<|endoftext|>b",
         "word " * 5000, "x" * 3000, "1234 5,6.7", "a\x0bb\x0cc\x1cd\x85e  f  g", "the THE The"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def read_back(pieces):
    """The ids of every document, put together again; checks that windows are full and gapless."""
    docs, windows = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        assert p.start not in docs[p.doc_id]
        docs[p.doc_id][p.start] = ids
        windows[p.sequence_id].append((p.offset, p.length))
    for spans in windows.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at & (at - 1) == 0  # a power of two, as the full size is
    return {d: [i for s in sorted(parts) for i in parts[s]] for d, parts in docs.items()}, len(windows)


def test_every_id_lies_in_one_place(spark, rows, plain):
    data = [(i, t, [None, "", "web", "books", "rare"][i % 5 if i < 40 else 2], 1) for i, t in enumerate(TEXTS * 6)]
    docs = rows(data, "doc_id long, text string, source string, part int").repartition(5)
    for plan in (mixture.Mixture(), mixture.Mixture(window=256, least=16, group_windows=9),
                 mixture.Mixture(window=64, least=1, group_windows=50, targets={"web": 0.2, "books": 0.7, "none": 0.1})):
        found, _ = read_back(mixture.pack_mixture(docs, plan).collect())
        assert found == {i: plain(t) for i, t, *_ in data}
    assert mixture.pack_mixture(docs.limit(0)).count() == 0
    nameless = mixture.pack_mixture(rows([(None, "a b", "x")] * 2, "doc_id long, text string, source string")).collect()
    assert sum(p.length for p in nameless) == 2 * len(plain("a b"))


def test_windows_hold_the_wanted_shares(spark, rows):
    sizes = {"web": 60, "books": 30, "rare": 10}
    docs = rows([(i, "one two three four " * 30, s) for i, s in enumerate(
        s for s, n in sizes.items() for _ in range(10 * n))], "doc_id long, text string, source string").repartition(6)

    def shares(plan):
        held = defaultdict(Counter)
        for p in mixture.pack_mixture(docs, plan).collect():
            held[p.sequence_id][p.source] += p.length
        return [w for _, w in sorted(held.items()) if sum(w.values()) == plan.window]

    for windows in (shares(mixture.Mixture(least=1, group_windows=8)),):
        for w in windows:
            assert all(abs(w[s] - 20.48 * n) <= 8 for s, n in sizes.items())
    turns = shares(mixture.Mixture(least=300, group_windows=8))
    assert min(n for w in turns for n in w.values()) >= 1
    for first in range(0, len(turns) - 8, 8):  # what one window lacks, later ones give
        total = sum(turns[first:first + 8], Counter())
        assert all(abs(total[s] / 8 - 20.48 * n) <= 150 for s, n in sizes.items())
    wanted = shares(mixture.Mixture(least=1, group_windows=8, targets={"rare": 0.5, "web": 0.25}))
    assert all(abs(wanted[0][s] / 2048 - n) < 0.02 for s, n in {"rare": 0.5, "web": 0.25, "": 0.25}.items())


def test_what_is_owed_is_carried(spark):
    sizes, windows = [700, 250, 50, 24], mixture.rooms(1024, 64)
    turns = mixture.serve(sizes, [0.0] * 4, windows, 8)
    given = Counter()
    for queue, n, window in turns:
        given[queue] += n
        for q, size in enumerate(sizes):
            assert given[q] <= size * (window + 1) / 16 + 8 + 64
    assert [given[q] for q in range(4)] == sizes
    assert mixture.rooms(2048 * 3 + 1025, 2048) == [2048] * 3 + [1024, 1]
