"""Quality scores: kernel ridge regression on document statistics, then isotonic calibration.

Random Fourier features turn the statistics of a text into cosines whose products
approximate a Gaussian kernel. Their normal equations are sums over documents, so tasks
add up their own part and only a small square matrix is solved. Isotonic regression on
documents that the fit did not use turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.llm.labels import labelled_sample, remainder_of_id
from salesmart.session import stored

MOST_LABELLED = 20_000
FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: What a byte of UTF-8 text is: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 full stop or comma, 6 other mark, 7 beyond ASCII.
KINDS = np.array(
    [7 if b > 127 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit()
     else 4 if chr(b).isspace() else 5 if chr(b) in ".," else 6 if b > 32 else 0 for b in range(256)]
)


def statistics(text: bytes | None) -> list[float]:
    """Length, character kinds, line and word statistics of a text; zeros if it has no words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * 16
    n, size = len(words), len(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(KINDS, weights=counts, minlength=8) / size
    each = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(n), size / n, *kinds[1:],
        len(each) / n, max(each.values()) / n, (pairs + 1) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), counts[ord("|")] / n,
    ]


@dataclass
class QualityModel:
    """``middle`` and ``spread`` scale statistics; ``steps`` map raw scores to probabilities."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        """A constant, then cosines along random directions."""
        rng = np.random.default_rng(17)
        turns = rng.normal(0, 1 / KERNEL_WIDTH, (stats.shape[1], FEATURES))
        waves = np.cos(np.clip((stats - self.middle) / self.spread, -8, 8) @ turns + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([np.ones((len(stats), 1)), waves * np.sqrt(2 / FEATURES)])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is good."""
        return np.interp(self.raw(np.array([statistics(t) for t in texts]).reshape(-1, 16)), *self.steps)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function of ``x`` nearest to ``y``, as points to interpolate between; equal ``x`` count as one point."""
    pools: list[list[float]] = []  # sum of y, count, sum of x
    points, at, counts = np.unique(x, return_inverse=True, return_counts=True)
    for a, b, n in zip(points, np.bincount(at, weights=y, minlength=len(points)), counts):
        pools.append([b, n, a * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 2] / total[:, 1], total[:, 0] / total[:, 1]


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> QualityModel:
    """A model from up to ``most`` rows of ``labels`` (``doc_id``, ``quality``).

    Three quarters of them fit the scores and the last quarter calibrates them. Without
    labels in both parts, every text scores 0.5.
    """

    @F.pandas_udf("array<double>")
    def stats_of(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    sample = labelled_sample(docs, labels, "quality", most)
    sample = stored(sample.select(stats_of(F.col("text").cast("binary")).alias("stats"), "label", "part"), "labelled")
    fitted = sample.where("part > 0")
    scale = fitted.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    flat = QualityModel(np.zeros(16), np.ones(16), np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    if not scale:
        return flat
    model = QualityModel(np.array([r[1] for r in scale]), np.array([r[2] for r in scale]) + 1e-6, flat.weights, flat.steps)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(np.array(batch["stats"].to_pylist()).reshape(-1, 16))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    sums = fitted.mapInArrow(add_up, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = sums.orderBy("cell").toPandas()["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    ridge = np.eye(FEATURES + 1) * RIDGE * max(cells[0, 0], 1)
    model.weights = np.linalg.solve(cells[:, :-1] + ridge / 10, cells[:, -1])
    rest = sample.where("part = 0").select("stats", "label").collect()
    if rest:
        model.steps = isotonic(model.raw(np.array([r.stats for r in rest])), np.array([r.label for r in rest], float))
    return model if rest else flat


def add_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with the probability that ``text`` is good; NULL scores like an empty text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.withColumn(score, scored(F.col("text").cast("binary")))


def run_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, with a mark on those whose labels were not learned from."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet").where(remainder_of_id(4) != 2)
    return add_quality(docs.select("doc_id", "text"), fit_quality(docs, labels)).select(
        "doc_id", (remainder_of_id(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
