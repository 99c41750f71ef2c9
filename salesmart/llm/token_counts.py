"""Counts the tokens that a unigram tokenizer would make, without making them.

An Aho-Corasick automaton names every vocabulary piece that ends at a character, and
dynamic programming keeps the best score and the number of pieces up to there. Scores are
added from the left and only a better one replaces another, so ties fall as they do in
the tokenizer: for the longest last piece. Words are cut apart before, as the tokenizer
does, and counts of recent words are kept.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 500_000
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class PieceVocabulary:
    """Scores by piece. A character that no piece covers counts as its UTF-8 bytes."""

    scores: dict[str, float]
    worst: float

    @classmethod
    def from_model(cls, path: str) -> PieceVocabulary:
        """Pieces and scores of a SentencePiece model file, without its control and byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in normal}, min(map(model.get_score, ids)))

    def __getstate__(self) -> dict:
        return {"scores": self.scores, "worst": self.worst}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            found.add_word(piece, (len(piece), score))
        found.make_automaton()
        return found

    @cached_property
    def known(self) -> dict[str, int]:
        return {}

    def count_word(self, word: str) -> int:
        """Number of pieces on the best path through a word."""
        best: list[float | None] = [0.0] + [None] * len(word)
        pieces, unknown = [0] * (len(word) + 1), self.worst - UNKNOWN_PENALTY
        ends = self.automaton.iter(word) if self.scores else iter(())
        end, match = next(ends, (len(word), None))
        for at, character in enumerate(word):
            single = False
            while end == at:
                length, score = match
                single |= length == 1
                total = best[at + 1 - length] + score
                if best[at + 1] is None or total > best[at + 1]:
                    best[at + 1], pieces[at + 1] = total, pieces[at + 1 - length] + 1
                end, match = next(ends, (len(word), None))
            if not single and (best[at + 1] is None or best[at] + unknown > best[at + 1]):
                best[at + 1], pieces[at + 1] = best[at] + unknown, pieces[at] + len(character.encode())
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 if it is None or empty. Each space opens a new word."""
        if not text:
            return 0
        known, total = self.known, 0
        words = text.replace(" ", SPACE).split(SPACE)
        for word in words[not words[0] :]:
            n = known.get(word)
            if n is None:
                if len(known) >= WORDS_KEPT:
                    known.clear()
                n = known[word] = self.count_word(SPACE + word)
            total += n
        return total


def token_count(text: str | Column, vocabulary: PieceVocabulary) -> Column:
    """The number of tokens in a text column, 0 for NULL."""

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(vocabulary.count, na_action=None)

    return counted(text)


def run_token_counts(spark: SparkSession, location: str, model: str | None = None) -> DataFrame:
    """Tokens of every document. ``model`` defaults to the 32k piece model in the folder TOKENIZER_DIR."""
    vocabulary = PieceVocabulary.from_model(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
