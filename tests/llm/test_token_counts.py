"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from salesmart.llm.token_counts import MODEL_FILE, PieceVocabulary, token_count


def tokenizer(scores):
    """The same vocabulary in a library tokenizer, with byte pieces for unknown characters."""
    vocab = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + list(scores.items())
    made = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=True))
    made.pre_tokenizer = pre_tokenizers.Metaspace()
    return made


TIES = {"▁": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, "bb": -1.5, "▁a": -3.0, "▁ab": -2.5, "é": -4.0}


@settings(max_examples=400, deadline=None)
@given(st.text("ab é\n中c", max_size=30))
def test_ties_and_unknown_characters(text):
    assert PieceVocabulary(TIES, min(TIES.values())).count(text) == len(tokenizer(TIES).encode(text).ids)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.from_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_full_vocabulary(vocabulary):
    rng, pieces, real = random.Random(2), list(vocabulary.scores), tokenizer(vocabulary.scores)
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=rng.randrange(20))).replace("▁", " ")
        assert vocabulary.count(text) == len(real.encode(text).ids)


def test_missing_and_long_texts(spark, vocabulary):
    long = "The quick brown fox. " * 5000 + "x" * 20000
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, long), (4, long)], "doc_id bigint, text string")
    got = [r[0] for r in docs.select(token_count("text", vocabulary)).collect()]
    assert got[:3] == [0, 0, 1] and got[3] == got[4] == len(tokenizer(vocabulary.scores).encode(long).ids)
    assert docs.limit(0).select(token_count("text", vocabulary)).count() == 0
