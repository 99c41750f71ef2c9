"""Text statistics against plain counting, and outliers against rows made to stand out."""

from __future__ import annotations

import random
import re

import numpy as np

from salesmart.llm import quality_rules as qr


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "a", "a a a a", "a a a", "x\n\nx\n \nx \nx", "é😀 #b\x0b中|c d"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "# ", "é"], k=rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string, words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in qr.text_statistics(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_windows_that_share_a_hash_are_told_apart(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(4, 90))) for _ in range(60)]
    # With 62 bits for places, hashes have two bits left and nearly all windows share them.
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "split(text, ' ') AS words")
    got = docs.selectExpr("text", f"{qr.repeated_words('62')} AS found").collect()
    assert all(r.found == plain(r.text)[4] for r in got)


def test_rows_apart_from_their_group_are_far(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group, centre in (("a", 0.0), (None, 50.0)):
        x = rng.multivariate_normal([centre] * 4, np.eye(4) + 0.5, 400)
        x[:80] += 30
        rows += [(group, i < 80, *map(float, r)) for i, r in enumerate(x)]
    rows.append(("lone", False, 1.0, 2.0, 3.0, 4.0))
    table = spark.createDataFrame(rows, "g string, odd boolean, x0 double, x1 double, x2 double, x3 double")
    got = qr.robust_distances(table, ["g"], [0.01] * 4).collect()
    assert len(got) == len(rows)
    assert all((r.distance > qr.MOST_DISTANCE) == r.odd for r in got)


def test_limits_and_empty_table(spark):
    few, same = "only a few words", "one two three " * 40
    docs = spark.createDataFrame([(1, few, None, None), (2, same, None, None), (2, same, None, None), (3, None, "en", "s")], "doc_id int, text string, lang string, source string")
    assert [(r.base_failed, r.kept) for r in qr.quality_rules(docs).collect()] == [(True, False)] * 4
    assert qr.quality_rules(docs.limit(0)).count() == 0
