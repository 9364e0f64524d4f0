import hashlib
import re
import time

import pytest

from retailflow.llm import disclosure

# Made-up identifiers, well-formed and malformed.
TEXTS = [
    None, "", "mail ann.b@host.example.org, or x@y", "a@b.c_d@e.f and a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999. or +12", "é🙂 bob@host.example 10.0.0.1\n",
    "7" * 30000, "a" * 30000 + " " + "1.2." * 500, "+1 555 010 9999 4111111111111111 z@z.example 8.8.8.8",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def expected(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(out))


def test_spans_equal_a_plain_search(spark, rows, tmp_path):
    rows([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in disclosure.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i].spans == expected(text), text
        assert got[i].base_sha256 == hashlib.sha256(expected(text).encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(rows):
    # Made-up people: the code name "zephyrine" is only ever written near one address.
    told = [(i, f"note {w} from zephyrine at z@host.example about the {w} plan", "x")
            for i, w in enumerate(["red", "blue", "green", "grey", "pink"])]
    other = [(10 + i, f"the plan about note {i} from nobody", "x") for i in range(30)]
    return rows([*told, *other, (99, "ask Zephyrine", None), (100, None, "x")],
                "doc_id long, text string, pattern string")


def test_terms_that_meet_only_one_identifier_are_telling(corpus):
    terms = disclosure.telling_terms(disclosure.find_identifiers(corpus))
    assert [r.term for r in terms.collect()] == ["zephyrine"]


def test_sanitise_replaces_spans_and_keeps_the_rest(corpus):
    clean = disclosure.sanitise(corpus)
    assert clean.columns == corpus.columns
    got = {r.doc_id: r for r in clean.collect()}
    assert got[0].text == "note red from  at <email> about the red plan"
    assert got[99].text == "ask " and got[100].text is None
    assert got[10].text == "the plan about note 0 from nobody" and got[10].pattern == "x"


def test_names_far_from_an_identifier_and_in_fixed_signatures_are_telling(rows):
    """Made-up letters: a name at the top with its address at the bottom, a fixed signature, and copies of one text."""
    filler = "we talk about the weather and the harvest again " * 5
    words = ["red", "blue", "green", "grey", "pink"]
    far = [(i, f"dear quillon {w} {filler} q@host.example") for i, w in enumerate(words)]
    signed = [(10 + i, f"{w} {filler} {filler} regards from ombrette at o@host.example today") for i, w in enumerate(words)]
    copies = [(20 + i, f"copied marivelle {filler} m@host.example") for i in range(5)]
    other = [(30 + i, f"dear {w} copied regards from nobody at home today {filler}") for i, w in enumerate(words * 8)]
    found = disclosure.find_identifiers(rows(far + signed + copies + other, "doc_id long, text string"))
    assert sorted(r.term for r in disclosure.telling_terms(found).collect()) == ["ombrette", "quillon"]


def test_time_grows_with_the_number_of_matches(rows):
    """Made-up addresses, tens of thousands in one text: all are found and replaced, in time in proportion to their number."""
    def seconds(n):
        docs = rows([(1, "é a@b.example" * n)], "doc_id long, text string")
        start = time.perf_counter()
        found = disclosure.find_identifiers(docs).select(disclosure.F.size("email"), disclosure.F.element_at("email", -1)["start"]).first()
        assert tuple(found) == (n, 13 * n - 11)
        assert disclosure.sanitise(docs).first().text == "é <email>" * n
        return time.perf_counter() - start
    seconds(100)
    few = seconds(16_000)
    assert seconds(64_000) < 8 * few + 5


def test_rows_without_an_id_and_repeated_ids_keep_their_texts(rows):
    """Made-up addresses in rows that no id tells apart, with columns named like the operator's own."""
    docs = rows([(None, "to a@b.example", 1), (None, "plain", 2), (1, "to c@d.example", 3), (1, None, 4)], "doc_id long, text string, row int")
    got = sorted(disclosure.sanitise(docs).collect(), key=lambda r: r.row)
    assert [tuple(r) for r in got] == [(None, "to <email>", 1), (None, "plain", 2), (1, "to <email>", 3), (1, None, 4)]


def test_empty_table(rows):
    none = rows([], "doc_id long, text string")
    assert disclosure.sanitise(none).count() == 0
