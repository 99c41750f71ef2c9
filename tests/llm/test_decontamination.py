"""Benchmark matches against plain edit distances."""

from __future__ import annotations

import random

from hypothesis import given, settings, strategies as st

from salesmart.llm import decontamination as dc

LETTERS = st.text("abc", max_size=14)


def plain_distance(pattern, text, most):
    row = list(range(len(pattern) + 1))
    best = None
    for end, c in enumerate(text, 1):
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (p != c)))
        row = new
        if row[-1] <= most and (best is None or row[-1] < best[0]):
            best = row[-1], end
    return best


@settings(max_examples=300, deadline=None)
@given(LETTERS.filter(bool), LETTERS, st.integers(0, 5))
def test_distance(pattern, text, most):
    assert dc.edit_distance_within(pattern, text, most) == plain_distance(pattern, text, most)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab ", max_size=30), max_size=4), st.text("ab ", max_size=80))
def test_matches_are_those_within_the_budget(items, text):
    items = {i: dc.fold(t) for i, t in enumerate(items) if dc.fold(t)}
    want = {}
    for i, t in items.items():
        if hit := plain_distance(t, dc.fold(text), int(len(t) * 0.1)):
            want[i] = hit[0]
    assert {i: d for i, d, _ in dc.ItemMatcher(items).matches(text)} == want


def test_documents_with_changed_items_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_ITEMS", 2)
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=6)) for _ in range(n))
    items = [(i, words(30)) for i in range(5)] + [(7, None), (8, ""), (9, " \n ")]
    near = list(items[3][1])
    for i in range(5, 200, 20):
        near[i] = "x"
    docs = [(1, words(50) + " " + items[0][1].upper() + ". " + words(9), 0), (2, "".join(near), 0), (3, words(200), 0)]
    docs += [(4, None, 0), (5, "", 0), (3, docs[2][1], 0), (None, items[1][1].replace(" ", "\n"), 0)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame(docs, "doc_id bigint, text string, item_id int")
    assert sorted(str(r.doc_id) for r in dc.drop_contaminated(table, benchmark).collect()) == ["3", "3", "4", "5"]
    assert dc.drop_contaminated(table, benchmark.limit(0)).count() == len(docs)
    assert dc.drop_contaminated(table.limit(0), benchmark).count() == 0


def test_items_that_share_an_id_or_have_none(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_ITEMS", 1)
    items = [(1, "the first of two questions"), (1, "quite another question here"), (None, "a question without number"), (2, "THE  first of two questions")]
    texts = [(i, f"so {t} it is") for i, (_, t) in enumerate(items)] + [(9, "nothing of that kind")]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 1), (0, 2), (3, 1), (3, 2), (1, 1), (2, None)}
    assert [r.doc_id for r in dc.drop_contaminated(docs, benchmark).collect()] == [9]
