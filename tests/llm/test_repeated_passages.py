"""Repeated passages against a search for every window of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesmart.llm import repeated_passages as rp

LEAST = rp.LEAST_WORDS


def plain_gear(text):
    h, out = 0, []
    for b in text:
        h = (2 * h + int(rp.GEAR[b])) % (1 << 16)
        out.append(h)
    return out


def test_gear_hash():
    text = bytes(random.Random(1).choices(range(256), k=300))
    assert rp.gear_hashes(np.frombuffer(text, np.uint8)).tolist() == plain_gear(text)


def test_borders_resist_insertions():
    words = [f"word{i * i}" for i in range(400)]
    one, two = " ".join(words).encode(), " ".join(["new", "start", *words]).encode()
    assert len(set(rp.chunks(one)[1]) - set(rp.chunks(two)[1])) <= 1 < 30 < len(rp.chunks(one)[1])


def brute(rows):
    """Words of each document that lie in a window which a smaller id has."""
    holder = {}
    for i, text in rows:
        words = (text or "").split()
        for at in range(len(words) - LEAST + 1):
            key = tuple(words[at : at + LEAST])
            holder[key] = min(holder.get(key, i), i)
    return {
        (i, at + k)
        for i, text in rows
        for at in range(len((text or "").split()) - LEAST + 1)
        if holder[tuple(text.split()[at : at + LEAST])] < i
        for k in range(LEAST)
    }


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages of many lengths at other places, whole copies, short and missing texts."""
    rng = random.Random(11)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    shared = [fresh(n) for n in (12, 50, 52, 70, 90, 200)]
    out = []
    for i in range(40):
        parts = fresh(rng.randrange(40))
        for p in rng.sample(shared, 2):
            parts += p + fresh(rng.randrange(1, 30))
        out.append((i * 7 % 41, rng.choice([" ", "\n ", "\t"]).join(parts)))
    # Words and short phrases said over and over, between other words.
    for i, phrase in enumerate(("the", "buy now", "| 0", "a b c", "one two three four", "x"), 200):
        run = (phrase.split() * 80)[: 51 + 7 * (i - 200)]
        out += [(i + 10 * k, " ".join(fresh(5 + k) + run + fresh(9 - k))) for k in range(3)]
    return out + [(100, out[5][1]), (101, out[5][1]), (102, None), (103, ""), (104, " ".join(shared[5])), (105, "a b c")]


def test_passages_match_all_windows(spark, rows):
    got = set()
    for r in rp.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), LEAST).collect():
        assert r.first_doc_id < r.doc_id and r.words >= LEAST
        got |= {(r.doc_id, r.first_word + k) for k in range(r.words)}
    want = brute(rows)
    assert got == want


@pytest.mark.parametrize("letters", ["abcdefgh", "ab", "a"])
def test_every_shortest_repeat_holds_a_shared_chunk(letters):
    rng = random.Random(3)
    fresh = lambda n: ["".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(n)]
    for least in (1, 2, 9, 12, 20, LEAST):
        for _ in range(1000):
            passage = fresh(least)
            one, two = (fresh(rng.randrange(1, 40)) + passage + fresh(rng.randrange(40)) for _ in range(2))
            assert set(rp.chunks(" ".join(one).encode(), least)[1]) & set(rp.chunks(" ".join(two).encode(), least)[1])


def test_cutting_leaves_the_rest(spark, rows):
    odd = [(None, rows[5][1], 1, "x"), (102, None, 1, "x")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows] + odd, "doc_id bigint, text string, n_chars bigint, word string")
    left = rp.cut_repeats(docs, LEAST)
    assert left.columns == docs.columns
    gone, result = brute(rows), {r.doc_id: r for r in left.collect()}
    assert 104 not in result and {100, 101}.isdisjoint(result)
    assert result[None].text == rows[5][1] and result[102].text is None and result[105].text == "a b c"
    texts = dict(rows)
    for i, r in result.items():
        if i is not None and r.text is not None:
            kept = [w for k, w in enumerate(texts[i].split()) if (i, k) not in gone]
            assert len(r.text.split()) - len(kept) in (0, *range(51, 60)) and r.n_chars == len(r.text)
    assert rp.cut_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_cut_alone(spark, rows, monkeypatch):
    monkeypatch.setattr(rp, "COMMON", 3)
    words = lambda a, b: " ".join(f"w{i * i}" for i in range(a, b))
    docs = [(1, words(0, 80)), (2, words(500, 520) + " " + words(0, 80)), (2, words(600, 750)), (2, words(600, 750))]
    left = rp.cut_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, len(r.text.split())) for r in left) == [(1, 80), (2, 20), (2, 150), (2, 150)]
