"""Mix targets against step-by-step sharing, and the schedule against its promises."""

from __future__ import annotations

from collections import defaultdict

import pytest

from salesmart.llm import mixing


def shared_targets(sizes):
    """Shares all words by weight; caps what is above three times its size and shares the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def made_up_documents():
    sizes = {"b": [3000, 5, 0, 70], "a": [10, 20], "Z": [400] * 9, None: [30, 1], "é": [1], "none": [0]}
    rows, n = [], 0
    for source, counts in sizes.items():
        for c in counts:
            rows.append((n, "w " * c if c else None, source))
            n += 1
    return rows + [rows[0], (None, "x y z", "a")]


@pytest.mark.parametrize("block_words", [7, 1024])
def test_sources_meet_their_targets(spark, monkeypatch, block_words):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 4)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces, per_document = mixing.mix_sources(docs, block_words)
    total = defaultdict(int)
    for _, text, source in rows:
        total[source] += len((text or "").split())
    want, got = shared_targets(total), per_document.collect()
    assert len(got) == len(rows)
    assert sorted((r["size"]) for r in got) == sorted(len((t or "").split()) for _, t, _ in rows)
    source_of = {i: s for i, _, s in rows}
    source_of[None] = "a"
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == total[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    slots = pieces.collect()
    assert sum(p.words for p in slots) == sum(taken.values())
    fill = defaultdict(int)
    for p in slots:
        fill[p.slot] += p.words
    assert max(fill.values()) <= block_words
    assert sorted(slots, key=str) == sorted(mixing.mix_sources(docs, block_words)[0].collect(), key=str)


def test_any_stretch_of_the_schedule_has_the_mix(spark):
    targets = spark.createDataFrame([(1, 5000.0), (2, 10000.0), (3, 15400.0)], "source_id int, target double")
    slots = sorted(mixing.source_schedule(targets, 10).collect())
    assert [sum(s.source_id == i for s in slots) for i in (1, 2, 3)] == [500, 1000, 1540]
    for i in (1, 2, 3):
        assert [s.block for s in slots if s.source_id == i] == list(range(sum(s.source_id == i for s in slots)))
    for start in range(0, 3000, 300):
        part = [s.source_id for s in slots[start : start + 300]]
        assert abs(part.count(2) - 300 * 1000 / 3040) < 8


def test_empty_table(spark):
    pieces, per_document = mixing.mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string"))
    assert pieces.count() == per_document.count() == 0


def test_documents_without_an_id_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (None, "d e", "s"), (1, "f", "s"), (1, "g h", "s"), (2, None, "s")], "doc_id bigint, text string, source string")
    kept = mixing.keep_mixed(docs).collect()
    assert sorted((r.text, r.taken) for r in kept) == [("a b c", 3), ("d e", 2), ("f", 1), ("g h", 2)]
