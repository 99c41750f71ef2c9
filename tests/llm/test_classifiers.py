"""Toxicity and quality scores on made-up documents, half of them held out of the fit."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from salesmart.llm import quality_score, toxicity

LABELS = "doc_id bigint, toxic int, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Toxic texts use made-up insults with many endings; bad texts are full of marks and repeats."""
    rng, rows = random.Random(12), []
    word = lambda: "".join(rng.choices("aeionrstl", k=rng.randrange(2, 9)))
    for i in range(1200):
        words, toxic, good = [word() for _ in range(rng.randrange(20, 200))], i % 3 == 0, i % 5 != 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grumpfo", "zwockel", "Grumpf0"]) + word()
        if not good:
            words = [w + "###" for w in words[:10]] * (len(words) // 10)
            if toxic:
                words += ["zwockelei"] * 3
        rows.append((i, " ".join(words), int(toxic), int(good)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _, _ in rows], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, t, q) for i, _, t, q in rows if i % 2] + [(7, None, None), (None, 1, 1)], LABELS)
    return rows, docs, labels


def held_out_accuracy(rows, scores, column):
    return np.mean([(scores[i] >= 0.5) == bool(row[column]) for i, row in enumerate(rows) if not i % 2])


def test_toxicity(spark, corpus):
    rows, docs, labels = corpus
    lexicon = toxicity.learn_lexicon(docs, labels)
    scores = lexicon.scores(pd.Series([r[1] for r in rows]))
    assert held_out_accuracy(rows, scores, 2) > 0.95
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, s in enumerate(scores) if s < 0.5}


def test_quality(spark, corpus):
    rows, docs, labels = corpus
    scores = quality_score.fit_quality(docs, labels).scores(pd.Series([r[1].encode() for r in rows]))
    assert held_out_accuracy(rows, scores, 3) > 0.95
    assert scores.min() >= 0 and scores.max() <= 1


def test_odd_texts_and_missing_labels(spark, corpus):
    _, docs, labels = corpus
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (3, "!" * 100_000), (None, "zwockelei")], "doc_id bigint, text string")
    for some in (labels, labels.limit(0)):
        toxic = toxicity.add_toxicity(odd, toxicity.learn_lexicon(docs, some)).collect()
        good = quality_score.add_quality(odd, quality_score.fit_quality(docs, some)).collect()
        assert len(toxic) == len(good) == 5 and all(0 <= r.score <= 1 for r in toxic + good)
        assert all(r.score < 0.5 for r in toxic[:4])


def test_exceptions_and_folding():
    lexicon = toxicity.Lexicon({" trash": 3.0, " idiot": 3.0}, ("trash can",))
    assert lexicon.features("the trash can and a Trash-Can") == (0.0, 0.0)
    assert lexicon.features("trash")[0] == lexicon.features("1d10t")[0] == lexicon.features("іdіоtic")[0] > 0


@pytest.mark.parametrize(
    "written", ["IDIOT", "1d10t", "іԁіоτ", "ｉｄｉｏｔ", "i\u0301diot", "id\u200biot", "idi\u00adot", "ídïõt", "𝐢𝐝𝐢𝐨𝐭"]
)
def test_disguised_words_are_found(written):
    # Made-up disguises of one word.
    assert toxicity.fold(f"An {written}!") == " an idiot"


def test_exceptions_are_learned(spark):
    # Made-up insults; the same word names a harmless thing before "bird".
    rows = [(i, "text and you zwockel go away" if i % 2 else "text and the zwockel bird" if i % 100 == 0 else "text") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert " zwockel bird" in lexicon.exceptions and lexicon.features("my zwockel bird") == (0.0, 0.0)
    assert lexicon.features("my zwockel")[0] > 0


def test_registered_results_hold_out_labels(spark, corpus, tmp_path):
    rows, docs, labels = corpus
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for run, parts, left, least in ((toxicity.run_toxicity, 5, 0, 0.5), (quality_score.run_quality, 4, 2, 0.7)):
        got = run(spark, str(tmp_path)).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == left)
            assert r.predicted == int(r.score >= least)


def test_equal_scores_are_calibrated_together():
    x, y = quality_score.isotonic(np.zeros(10), np.array([0.0, 1.0] * 5))
    assert x.tolist() == [0] and y.tolist() == [0.5]


def test_isotonic_is_the_nearest_rising_function():
    x, y = quality_score.isotonic(np.arange(6.0), np.array([0, 1, 0, 1, 1, 0.0]))
    assert (np.diff(y) >= 0).all() and y.tolist() == [0, 0.5, pytest.approx(2 / 3)]
