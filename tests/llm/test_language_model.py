import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from retailflow.llm import language_model as lm


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def base_scores(docs):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs}
    seen = Counter(t for i, text in docs if not held[i] for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    log = lambda t: np.log10((seen[t] + 0.5) / (n + 0.5 * (v + 1)))
    return {i: (held[i], len(tokens(x)), sum(seen[t] > 0 for t in tokens(x)), n, pytest.approx(sum(map(log, tokens(x)))))
            for i, x in docs}


def result(df):
    return {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in df.collect()}


def test_counts_equal_a_plain_count(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    scored = lm.document_scores(spark, sf001).cache()
    assert result(scored) == base_scores([(r.doc_id, r.text) for r in table.collect()])


def test_held_out_perplexity_is_below_that_of_words_alone(spark, sf001):
    """The unigram score gives one probability to all unseen words together; spelt evenly, it sums to one."""
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    scored = lm.document_scores(spark, sf001).collect()
    seen = {t for r in scored if not r.held_out for t in tokens(docs[r.doc_id])}
    held = [r for r in scored if r.held_out]
    unseen = sum(len(t.encode()) + 1 for r in held for t in tokens(docs[r.doc_id]) if t not in seen)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) - unseen * np.log10(256)


def test_odd_rows_and_words_outside_the_common_ones(spark, rows, tmp_path):
    docs = [(i, t) for i, t in enumerate([None, "", " \n", "A a b c É é", "b b b new", "x\x0by", "\U0001f642 a"] * 3)]
    table = rows([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert result(lm.document_scores(spark, str(tmp_path))) == base_scores(docs)
    fold = lm.F.crc32(lm.F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    assert result(lm.score_texts(table, fold, settings=lm.Settings(frequent=0.2))) == base_scores(docs)
    assert lm.score_texts(table.limit(0), fold).count() == 0
    untrained = lm.score_texts(table, lm.F.lit(False)).where("doc_id = 0").first()
    assert untrained.score == pytest.approx(np.log10(1 / 256))


def test_predictions_sum_to_one():
    rng = np.random.default_rng(0)
    keys, counts = np.unique(rng.integers(97, 102, (4000, 4)) @ [1 << 24, 1 << 16, 1 << 8, 1], return_counts=True)
    model = lm.Speller(keys, counts * 50)
    sums = (10.0 ** model.logs[:, :-1].astype(float)).sum(axis=1) + (256 - len(model.letters)) * 10.0 ** model.logs[:, -1]
    assert np.allclose(sums, 1, atol=1e-4)


def test_words_of_a_text_sit_down_one_after_another():
    texts = ["b a b", "", "a a c a", "b"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    words = lm.split_words(data, np.cumsum([0, *map(len, texts)]), lm.SOLID)
    own, parent, at_end = lm.seat_in_texts(words, 0.5, 2.0)
    want, ends = [], []
    for text in texts:
        seen = Counter()
        for word in text.split():
            n = 2.0 + seen.total()
            want.append((max(seen[word] - 0.5, 0) / n, (2.0 + 0.5 * len(seen)) / n))
            seen[word] += 1
        ends.append((2.0 + 0.5 * len(seen)) / (2.0 + seen.total()))
    assert np.allclose(np.transpose([own, parent]), want) and np.allclose(at_end, ends)


def test_a_text_that_repeats_itself_is_likelier(spark, rows):
    docs = [(1, "one two three four five six"), (2, "one one one one one one"), (3, "six five four three two one")]
    scored = lm.score_texts(rows(docs, "doc_id long, text string"), lm.F.col("doc_id") != 2).collect()
    score = {r.doc_id: r.score for r in scored}
    assert score[2] > score[1] and score[1] == pytest.approx(score[3], abs=0.5)


def test_a_word_is_expected_after_the_word_before_it(spark, rows):
    """Both new texts hold the same words, which are equally frequent; only one keeps their order."""
    docs = [(i, "red apples green pears blue plums") for i in range(8)] + [(8, "red apples"), (9, "red pears")]
    table = rows(docs, "doc_id long, text string")
    for settings in (lm.Settings(), lm.Settings(common_pairs=3), lm.Settings(common_pairs=0)):
        score = {r.doc_id: r.score for r in lm.score_texts(table, lm.F.col("doc_id") < 8, settings=settings).collect()}
        if settings == lm.Settings():
            want = score
        assert score == pytest.approx(want, abs=1e-5)
        assert score[8] > score[9] + 0.3


def test_a_score_does_not_depend_on_how_the_corpus_is_divided(spark, rows):
    rng = np.random.default_rng(4)
    docs = [(i, " ".join(rng.choice(["red", "green", "blue", "plum", f"x{i}", f"y{i % 7}"], 40))) for i in range(60)]
    table = rows(docs, "doc_id long, text string")
    parts = [{r.doc_id: r.score for r in lm.score_texts(table.repartition(n), lm.F.col("doc_id") % 5 > 0,
                                                        settings=lm.Settings(frequent=0.01)).collect()} for n in (1, 6)]
    assert parts[0] == pytest.approx(parts[1], rel=1e-9)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark, rows):
    table = rows([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    got = lm.score_texts(table, lm.F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in got) == [(0, 2, 11), (0, 3, 11), (1, 3, 11), (1, 3, 11)]


def test_seats_and_tables_fill_a_context():
    """Seats of the words after a word and the weight of new ones add up to all customers."""
    rng = np.random.default_rng(2)
    n = np.array([40, 7, 2, 1, 1, 300])
    pair = np.arange(6)
    words = rng.dirichlet(np.ones(6))
    contexts = lm.Contexts(words, np.array([n.sum()]), [np.array([6.0])], 0.6, 1.0)
    for sweep in range(3):
        contexts.tables.append(np.array([contexts.sample(pair, n, sweep).sum()]))
    seats, new = contexts.seats(pair, n, 1), contexts.new(1)
    assert (seats >= 0).all() and contexts.tables[-1][0] > 6
    assert (seats.sum() + new[0] * words.sum()) / (n.sum() + 1.0) == pytest.approx(1)
