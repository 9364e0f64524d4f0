import os
import re

from retailflow.llm import templates

# Made-up benchmark questions.
ITEMS = [(1, "A train leaves at 9 and travels 120 km before it stops at 11 for water"),
         (2, "if Anna has 3 apples and Anna eats 1 apple how many has Anna left"),
         (3, "two words"), (4, None), (5, ""), (6, "A train leaves at 9 and travels 120 km before it stops at 11 for water")]


def leaks(rows, docs):
    found = templates.find_leaks(rows(docs, "doc_id long, text string"), rows(ITEMS, "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_exact_and_reparameterised_copies(rows):
    docs = [(1, "intro. " + ITEMS[0][1] + " outro"),
            (2, "A train leaves at 7 and travels 300 miles before it stops at 8 for water."),
            (3, "so if Maria has 5 apples and Maria eats 2 apple how many has Maria left"),
            (4, "so if Maria has 5 apples and Peter eats 2 apple how many has John left"),
            (5, None), (6, ""), (7, "A train leaves early and stops for water"), (8, "two words"), (9, "1 2 3 4 5 6 7 8")]
    assert leaks(rows, docs) == [(1, 1), (1, 6), (2, 1), (2, 6), (3, 2), (8, 3)]


def test_two_versions_in_one_text(rows):
    text = " ".join(f"if {n} has {i} apples and {n} eats {i + 1} apple how many has {n} left and"
                    for i, n in ((3, "Maria"), (5, "Peter")))
    assert leaks(rows, [(1, "so " + text)]) == [(1, 2)]


def test_contradictory_values_discard_only_their_windows(rows):
    """Made-up questions; the second document misspells one of three mentions of a name."""
    items = [(1, "there are 3 red apples and 3 green pears in the bowl"),
             (2, "when Anna goes to the market on a sunny day to buy some fruit for Anna and her friends then Anna pays")]
    docs = [(1, items[0][1].replace("3 red", "7 red").replace("3 green", "4 green")), (2, items[1][1].replace("then Anna", "then Ana")),
            (3, items[1][1].replace("when Anna", "when John").replace("for Anna", "for Peter").replace("then Anna", "then Maria"))]
    found = templates.find_leaks(rows(docs, "doc_id long, text string"), rows(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.share for r in found} == {(1, 1): 1.0, (2, 2): 16 / 18}


def test_rows_of_numbers_are_compared_by_value(rows):
    items = rows([(1, "2, 4, 6, 8, 10"), (2, "5 km 7 days 9 apples or more if they are left")], "item_id long, text string")
    docs = rows([(1, "x 11 22 33 44 55 66 77"), (2, "so 2 4 6 8 10 it is"), (3, "1 km 2 days 3 apples or more if they are left")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()) == [(2, 1), (3, 2)]


def test_copies_in_another_case_are_found(rows):
    """A made-up question full of names, written in small letters and in capitals."""
    item = "yesterday Anna met Peter and Maria near Paris while John and Laura drove from Rome to Berlin with Thomas"
    docs = [(1, "so " + item.lower()), (2, item.upper()), (3, item.lower().replace("met", "saw").replace("drove", "went"))]
    found = templates.find_leaks(rows(docs, "doc_id long, text string"), rows([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.share for r in found} == {1: 1.0, 2: 1.0}


def test_equals_a_plain_search(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    grams = lambda t: {tuple(w[i:i + 5]) for w in [re.findall(r"\w+", (t or "").lower())] for i in range(len(w) - 4)}
    items = {r.item_id: grams(r.text) for r in read("benchmark").collect()}
    want = {(r.doc_id, i) for r in read("documents").collect() for g in [grams(r.text)]
            for i, x in items.items() if x and len(x & g) >= 0.8 * len(x)}
    got = {(r.doc_id, r.item_id) for r in templates.benchmark_leaks(spark, sf001).collect()}
    assert want and got == want


def test_remove_leaking_keeps_columns_and_clean_rows(rows):
    docs = rows([(1, ITEMS[0][1], 5), (2, None, 6), (3, "clean", 7)], "doc_id long, text string, n_windows int")
    left = templates.remove_leaking(docs, rows(ITEMS, "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3]
    assert templates.remove_leaking(docs.limit(0), rows(ITEMS, "item_id long, text string")).count() == 0
