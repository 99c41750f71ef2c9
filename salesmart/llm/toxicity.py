"""Toxicity scores from a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits to the letters that they
stand for, everything else to single spaces. The lexicon holds word beginnings, so it
also covers inflected forms. Their weights are log odds learned from labelled documents.
A word counts with its longest entry, unless it stands inside an exception phrase. The
weights found are related to the text's length and turned into a probability.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.llm.labels import labelled_sample, remainder_of_id
from salesmart.session import stored

#: Letters of other alphabets, digits and signs that are used in place of Latin letters.
LOOK_ALIKES = str.maketrans({
    look: letter
    for letter, looks in {
        "a": "аαɑ4@", "b": "вβƅ8", "c": "сϲ", "d": "ԁđ", "e": "еεє3", "g": "ɡ", "h": "һн", "i": "іιı1", "j": "ј", "k": "кκ", "l": "ӏł",
        "m": "м", "n": "пη", "o": "оοσø0", "p": "рρ", "q": "ԛ", "r": "г", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ѵν", "w": "ԝωш",
        "x": "хχ", "y": "уγ",
    }.items()
    for look in looks
})
#: Accents that stand as characters of their own, and characters that nobody sees.
MARKS = re.compile("[\u0300-\u036f\u00ad\u034f\u061c\u180e\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: A phrase is an exception if so many harmless documents have it and no toxic one.
LEAST_HARMLESS = 3
#: Counts that a task holds before it passes them on.
PARTS_AT_ONCE = 100_000
STEM_LETTERS = (4, 5, 6, 7, 8)
MOST_LABELLED = 20_000
#: An entry must occur in so many toxic documents, and make toxic so many times likelier.
LEAST_DOCUMENTS, LEAST_ODDS = 4, 20.0


def fold(text: str) -> str:
    """Folded words, each after one space: accents, hidden characters and look-alikes make no difference."""
    if not text.isascii():
        text = MARKS.sub("", unicodedata.normalize("NFKD", text))
    return " " + NOT_LETTERS.sub(" ", text.lower().translate(LOOK_ALIKES)).strip()


def stems(folded: str) -> set[str]:
    """Beginnings of all words, and the words themselves, each after a space."""
    words = set(folded.split())
    return {" " + w[:n] for w in words for n in STEM_LETTERS if len(w) >= n} | {f" {w} " for w in words}


@dataclass
class Lexicon:
    """Weights of word beginnings, and what turns the weights in a text into a probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    #: Intercept, then factors of the text's weight and of its weight per thousand words, both as log(1 + x).
    model: np.ndarray = field(default_factory=lambda: np.array([-3.0, 2.0, 1.0]))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase) + " ", (len(fold(phrase)) + 1, None))
        found.make_automaton()
        return found

    def hits(self, folded: str) -> dict[int, tuple[int, float]]:
        """Where listed words start in a folded text that ends with a space, with the length and weight of their entries."""
        best: dict[int, tuple[int, float]] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            elif length > best.get(start, (0, 0.0))[0]:
                best[start] = length, weight
        for start, end in excused:
            for inside in [x for x in best if start <= x < end]:
                del best[inside]
        return best

    def phrases(self, text: str | None) -> set[str]:
        """Each listed word of a text together with the word before it, and with the word after it."""
        folded, found = fold(text or "") + " ", set()
        for start in self.hits(folded) if len(self.automaton) else ():
            end = folded.index(" ", start + 1)
            before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
            found |= {folded[before:end]} if before >= 0 else set()
            found |= {folded[start:after]} if after >= 0 else set()
        return found

    def features(self, text: str | None) -> tuple[float, float]:
        """Log weight of the text, in all and per thousand words; zeros if nothing is found."""
        if not text or not len(self.automaton):
            return 0.0, 0.0
        folded = fold(text) + " "
        total = sum(weight for _, weight in self.hits(folded).values())
        return float(np.log1p(total)), float(np.log1p(1000 * total / folded.count(" "))) if total else 0.0

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic."""
        found = np.array([self.features(t) for t in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-(self.model[0] + found @ self.model[1:])))


def _count(parts: Callable[[str | None], set[str]]) -> Callable:
    """Counts the documents, and toxic documents, that have each of a text's ``parts``, summed over what a task reads."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            columns = list(seen), list(seen.values()), [toxic[x] for x in seen]
            seen.clear()
            toxic.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "documents", "toxic"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                found = parts(text.as_py())
                seen.update(found)
                if label:
                    toxic.update(found)
                if len(seen) > PARTS_AT_ONCE:
                    yield counted()
        if seen:
            yield counted()

    return counts


def _summed(sample: DataFrame, parts: Callable[[str | None], set[str]]) -> DataFrame:
    counts = sample.select("text", "label").mapInArrow(_count(parts), "part string, documents bigint, toxic bigint")
    return counts.groupBy("part").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x, at = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(at)) * 0.1
        at = at + np.linalg.solve(curve, x.T @ (y - p) - 0.1 * penalty * at)
    return at


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Lexicon:
    """A lexicon from up to ``most`` rows of ``labels`` (``doc_id``, ``toxic``).

    Three quarters of them give the entries, then the exceptions: listed words next to a word
    that makes them harmless. The last quarter turns weights into probabilities. Without
    labels of both kinds, the lexicon is empty and scores are low.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", most), "labelled")
    fitted = sample.where("part > 0")
    sizes = {r.label: r.n for r in fitted.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Lexicon({})
    odds = F.expr(f"((toxic + 0.01D) / {sizes[1]}) / ((documents - toxic + 0.5D) / {sizes[0]})")
    entries = _summed(fitted, lambda text: stems(fold(text or ""))).withColumn("odds", odds)
    entries = entries.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("odds") >= LEAST_ODDS)).collect()
    lexicon = Lexicon({r.part: float(np.log(r.odds)) for r in entries})
    harmless = _summed(fitted, lexicon.phrases).where((F.col("toxic") == 0) & (F.col("documents") >= LEAST_HARMLESS)).collect()
    lexicon = Lexicon(lexicon.weights, tuple(sorted(r.part for r in harmless)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.features)

    rest = sample.where("part = 0").select(features("text").alias("found"), "label").collect()
    if len({r.label for r in rest}) == 2:
        lexicon.model = _logistic(np.array([r.found for r in rest]), np.array([r.label for r in rest], float))
    return lexicon


def add_toxicity(docs: DataFrame, lexicon: Lexicon, score: str = "score") -> DataFrame:
    """``docs`` with the probability that ``text`` is toxic; NULL and empty texts get the score of a text without hits.

    Bytes that are not UTF-8 separate words; the documents keep them.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(lexicon.scores(texts))

    return docs.withColumn(score, scored(F.make_valid_utf8("text")))


def train_labels(spark: SparkSession, location: str) -> DataFrame:
    """The labels that may be learned from: a fifth of all ids is held out for tests."""
    return spark.read.parquet(f"{location}/labels.parquet").where(remainder_of_id(5) != 0)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score is under one half."""
    free = next(f"score{i}" for i in range(len(docs.columns) + 1) if f"score{i}" not in docs.columns)
    return add_toxicity(docs, learn_lexicon(docs, labels), free).where(F.col(free) < 0.5).drop(free)


def run_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, with a mark on those whose labels were not learned from."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    lexicon = learn_lexicon(docs, train_labels(spark, location))
    return add_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", (remainder_of_id(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
