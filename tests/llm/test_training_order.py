import numpy as np
import pytest
from tokenizers import Tokenizer

from retailflow.llm import tokens, training_order


@pytest.mark.parametrize("total", [1, 2, 3, 17, 64, 1000, 70000])
def test_permutation(total):
    numbers = np.arange(total)
    one, two = (training_order.permute(numbers, total, key) for key in (1, 2))
    assert (np.sort(one) == numbers).all() and (np.sort(two) == numbers).all()
    assert total < 64 or ((one != two).mean() > 0.9 and abs(np.corrcoef(numbers, one)[0, 1]) < 0.4)
    assert (training_order.permute(numbers[total // 2:], total, 1) == one[total // 2:]).all()


def test_every_document_is_read_back(spark, rows, tmp_path):
    texts = [None, "", *[" ".join(f"word{i * j % 97}" for j in range(i * 3)) for i in range(40)]]
    docs = rows([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, slot int").coalesce(1)
    layout = training_order.Layout(length=64, shard_rows=8)
    stored = training_order.write_in_training_order(docs, str(tmp_path / "out"), layout).orderBy("slot").collect()
    assert [r.slot for r in stored] == list(range(len(stored))) and all(len(r.ids) == 128 for r in stored)
    assert all(r.shard == r.slot // 8 for r in stored)
    # Undo the permutation: sequences in their own order hold the documents one after another.
    order = training_order.permute(np.arange(len(stored)), len(stored), layout.key)
    ids = [i for s in order for i in np.frombuffer(stored[s].ids, "<u2")[:stored[s].n_tokens].tolist()]
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    assert ids == [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]]
    assert {d for r in stored for d in r.doc_ids} == set(range(len(texts)))
    assert training_order.read_from(spark, str(tmp_path / "out"), 21, layout).count() == len(stored) - 21
    assert training_order.write_in_training_order(docs.limit(0), str(tmp_path / "none"), layout).count() == 0


def test_rows_without_an_id_are_stored(rows, tmp_path):
    docs = rows([(None, "a b c"), (7, "d")], "doc_id long, text string").coalesce(1)
    stored = training_order.write_in_training_order(docs, str(tmp_path / "out"), training_order.Layout(length=64)).collect()
    assert [r.doc_ids for r in stored] == [[None, 7]]
