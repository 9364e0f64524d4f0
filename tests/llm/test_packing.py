import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retailflow.llm import packing, tokens

TEXTS = [None, "", " \n\t ", "It's a TEST, isn't it? Yes no", "é é ́x 漢字 🙂🙂 don't", "<|endoftext|> a<|endoftext|>b",
         "word " * 5000, "x" * 3000, "1234 5,6.7", "a\x0bb\x0cc\x1cd\x85e", "the THE The"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_the_tokenizer(plain, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 12)
    encoder = tokens.Encoder(tokens.tokenizer_path())
    for texts in (TEXTS, TEXTS[::-1], [None], [""]):
        got = [ids[a:b].tolist() for _, ids, bounds in encoder.encode(pa.array(texts, pa.string()))
               for a, b in zip(bounds, bounds[1:])]
        assert got == [plain(t) for t in texts]


def test_every_capacity_holds():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 500, 3000)
    bins = packing.best_fit(lengths, packing.Capacity(1000, 6, 300_000))
    for values, most in ((lengths, 1000), (np.ones(3000), 6), (lengths ** 2, 300_000)):
        assert np.bincount(bins, values).max() <= most
    free = packing.best_fit(lengths, packing.Capacity(1000))
    assert free.max() + 1 <= 1.01 * lengths.sum() / 1000 + 1


def test_packed_documents_read_back(spark, rows, plain):
    docs = rows([(i, t, 1) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, piece int")
    placed, docs_ids = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).orderBy("doc_id", "piece").collect():
        ids = plain((TEXTS * 3)[r.doc_id])[r.start:r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32 and r.piece == r.start // 2048
        docs_ids[r.doc_id] += ids
        placed[r.sequence_id].append((r.offset, r.length))
    assert [docs_ids[i] for i in range(len(TEXTS) * 3)] == [plain(t) for t in TEXTS * 3]
    for spans in placed.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(map(len, docs_ids.values()))
    assert len(placed) <= total / 2048 + 3
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_packed(rows, plain):
    docs = rows([(None, "a b"), (None, "c"), (5, None)], "doc_id long, text string")
    got = packing.pack_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.length) for r in got) == sorted([(0, len(plain("a b"))), (0, len(plain("c"))), (5, 1)])


def test_sequences_hold_their_token_ids(rows, plain):
    docs = rows([*enumerate(TEXTS), (None, "a b"), (1, "again")], "doc_id long, text string")
    got = packing.pack_documents(docs).collect()
    sequences = defaultdict(dict)
    for r in got:
        sequences[r.sequence_id][r.offset] = np.frombuffer(r.ids, "<u4").tolist()
    stream = [i for places in sequences.values() for _, ids in sorted(places.items()) for i in ids]
    assert sorted(stream) == sorted(i for t in [*TEXTS, "a b", "again"] for i in plain(t))
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in got)
