"""Whitens embeddings by principal components that are found in exact arithmetic.

Vectors become whole numbers first. Their sums and products are added up exactly, part by
part, so the scatter matrix is the same on every run and cluster. Its characteristic
polynomial is found modulo many primes, each by a reduction to Hessenberg form, and put
together by the Chinese remainder theorem. All of its roots are real, so the changes of
sign in the polynomial shifted by x tell how many lie above x; halving intervals isolates
each root to far more digits than a double has. Inverse iteration with long integers then
finds the null space that belongs to each root.

The work on the matrix depends on the length of the vectors, not on their number. It is
spread over tasks by prime and by component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Bits behind the point in long fixed-point numbers, and by which a root's interval is narrower than all roots.
FRACTION_BITS, ROOT_BITS = 160, 120
ROWS_AT_ONCE = 4096
LARGEST_LONG = (1 << 63) - 1


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(64 * c) of every entry: int64, or Python integers where that is too small.

    The fixed offset of the whole numbers is left out here: it changes neither covariances nor deviations.
    """
    scaled = np.floor(SCALE * vectors.astype(float))
    if np.abs(scaled).max(initial=0) < 2.0**31:
        return scaled.astype(np.int64)
    return np.array([[int(c) for c in row] for row in scaled], object).reshape(scaled.shape)


def exact_products(x: np.ndarray) -> np.ndarray:
    """The products of the columns of ``x``, summed over its rows without rounding."""
    if x.dtype != object and float(np.abs(x).max(initial=0)) ** 2 * len(x) < 2.0**53:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64)
    x = x.astype(object)
    return x.T @ x


def scatter_matrix(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums, and n times the sums of products less the products of sums."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = whole_numbers(batch["vector"].flatten().to_numpy().reshape(-1, size))
            for i in range(0, len(x), ROWS_AT_ONCE):
                part = x[i : i + ROWS_AT_ONCE]
                total += exact_products(np.column_stack([np.ones(len(part), part.dtype), part]))
        # Long sums travel in pieces of 60 bits, which any number of tasks can add up.
        cells = [(c, k, (abs(v) >> 60 * k & (1 << 60) - 1) * (1 if v > 0 else -1)) for c, v in enumerate(total.ravel()) for k in range(-(-int(abs(v)).bit_length() // 60))]
        if cells:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*cells)], ["cell", "piece", "value"])

    pieces = rows.select("vector").mapInArrow(add_up, "cell bigint, piece bigint, value bigint")
    sums = pieces.groupBy("cell", "piece").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    total = np.zeros((size + 1) ** 2, object)
    for r in sums.collect():
        total[r.cell] += int(r.value) << 60 * r.piece
    total = total.reshape(size + 1, size + 1)
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def primes() -> Iterator[int]:
    """Primes below 2**31, falling. The three bases decide primality for all numbers of that size."""
    for n in range((1 << 31) - 1, 3, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(b, odd, n) == 1 or any(pow(b, odd << i, n) == n - 1 for i in range(twos)) for b in (2, 3, 5, 7)):
            yield n


def characteristic_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - ``matrix``) modulo the prime ``p``, constant first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1 :, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[pivot, j + 1]] = h[[j + 1, pivot]]
        h[:, [pivot, j + 1]] = h[:, [j + 1, pivot]]
        factors = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2 :] = (h[j + 2 :] - factors[:, None] * h[j + 1]) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    steps = np.empty(0, np.int64)  # products of the entries below the diagonal
    for k in range(size):
        steps = np.append(steps * h[k, k - 1] % p, h[k, k - 1]) if k else steps
        column = np.append(h[:k, k] * steps % p, h[k, k])
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (column[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[size]


def _in_tasks(spark: SparkSession, count: int, make: Callable[[int], list], schema: str) -> list:
    """``make(i)`` for each i below ``count``, spread over tasks; ``schema`` names the one column of the results."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"i": frame["id"], "made": [make(int(i)) for i in frame["id"]]})

    spread = min(count, 4 * spark.sparkContext.defaultParallelism)
    made = spark.range(0, count, numPartitions=max(1, spread)).mapInPandas(rows, f"i bigint, made {schema}")
    return [r.made for r in sorted(made.collect())]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of det(x - ``scatter``), constant first."""
    size, trace = len(scatter), int(np.trace(scatter))
    # No root is negative, so no coefficient is larger than if all roots were equal.
    bound = 2 * (trace // size + 2) ** size
    chosen, product = [], 1
    for p in primes():
        if product > bound:
            break
        chosen.append(p)
        product *= p
    found = _in_tasks(spark, len(chosen), lambda i: characteristic_mod(scatter, chosen[i]).tolist(), "array<bigint>")
    total = [0] * (size + 1)
    for p, remainders in zip(chosen, found):
        others = product // p
        share = others * pow(others, -1, p)
        total = [t + share * r for t, r in zip(total, remainders)]
    return [t - product if t > product // 2 else t for t in (t % product for t in total)]


def _scaled(polynomial: list[int], bits: int) -> list[int]:
    """The polynomial whose roots are 2**``bits`` times as large."""
    return [c << bits * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than ``x``, for a polynomial that has real roots only."""
    shifted = list(polynomial)
    if x:
        for i in range(len(shifted) - 1):
            for j in range(len(shifted) - 2, i - 1, -1):
                shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], x: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


@dataclass
class Root:
    """``value`` / 2**``bits`` lies at a root, or within a hair of ``count`` of them."""

    value: int
    bits: int
    count: int


def largest_roots(polynomial: list[int], most: int) -> list[Root]:
    """The greatest roots above zero, falling, until there are ``most`` or no more; all roots must be real, none negative."""
    top = -polynomial[-2]  # the sum of the roots
    if top <= 0:
        return []
    bits = max(0, ROOT_BITS - top.bit_length())
    fine = _scaled(polynomial, bits)
    found: list[Root] = []
    todo = [(0, 1 << (top << bits).bit_length(), roots_above(polynomial, 0), 0)]
    while todo and sum(r.count for r in found) < most:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low == above_high + 1:  # a single root: the sign tells the side
            at_high = _value(fine, high)
            low, positive = high if at_high == 0 else low, at_high > 0
            while high - low > 1:
                middle = (low + high) // 2
                here = _value(fine, middle)
                if here == 0:
                    low = high = middle
                elif (here > 0) == positive:
                    high = middle
                else:
                    low = middle
        if high - low <= 1:
            found.append(Root(high, bits, above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(fine, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(scatter: np.ndarray, root: Root) -> np.ndarray:
    """Orthonormal rows that span what ``scatter`` stretches by ``root``.

    Solves with the shifted matrix in fixed-point numbers, so close roots don't blur.
    """
    size, one = len(scatter), 1 << FRACTION_BITS
    unit = 1 << max(1, int(np.trace(scatter)).bit_length() - 1)  # brings the matrix near 1
    shift = (root.value << FRACTION_BITS >> root.bits) // unit
    a = np.array([[(int(v) << FRACTION_BITS) // unit for v in row] for row in scatter], object)
    a -= np.diag(np.full(size, shift, object))
    rng = np.random.default_rng(7)
    starts = np.array([[int(v * 2**40) << FRACTION_BITS - 40 for v in row] for row in rng.normal(size=(size, root.count))], object)
    order, lower = np.arange(size), np.zeros((size, size), object)
    for j in range(size):
        pivot = j + int(np.argmax(np.abs(a[j:, j])))
        for matrix in (a, lower, order):
            matrix[[j, pivot]] = matrix[[pivot, j]]
        if a[j, j] == 0:
            a[j, j] = 1
        lower[j + 1 :, j] = (a[j + 1 :, j] << FRACTION_BITS) // a[j, j]
        a[j + 1 :, j:] -= lower[j + 1 :, j, None] * a[j, j:] >> FRACTION_BITS
    found = starts
    for _ in range(3):
        x = found[order]
        for j in range(size):
            x[j + 1 :] -= lower[j + 1 :, j, None] * x[j] >> FRACTION_BITS
        for j in range(size - 1, -1, -1):
            x[j] = (x[j] << FRACTION_BITS) // a[j, j]
            x[:j] -= a[:j, j, None] * x[j] >> FRACTION_BITS
        found = x
        for i in range(root.count):  # make them orthonormal, as long numbers still
            for k in range(i):
                found[:, i] -= (found[:, k] * ((found[:, k] * found[:, i]).sum() >> FRACTION_BITS)) >> FRACTION_BITS
            large = max(1, int(np.abs(found[:, i]).max()))
            found[:, i] = (found[:, i] << FRACTION_BITS) // large
            norm = Fraction(int((found[:, i] ** 2).sum()), one * one)
            scale = int(Fraction(1) / Fraction(float(norm) ** 0.5) * one)
            found[:, i] = found[:, i] * scale >> FRACTION_BITS
    rows = (found.T / one).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Whitening:
    """Components of ``n`` vectors: ``axes`` are unit vectors, ``variances`` theirs, both falling by variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened vectors, and n squared times each one's squared distance from the mean (None if above a long)."""
        x = whole_numbers(vectors)
        reach = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums.tolist()))
        if reach**2 * x.shape[1] > LARGEST_LONG:
            x = x.astype(object)
        apart = self.n * x - self.sums.astype(x.dtype)
        squares = [int(d) if d <= LARGEST_LONG else None for d in (apart * apart).sum(axis=1)]
        return (apart / self.n).astype(float) @ (self.axes / np.sqrt(self.variances)[:, None]).T, squares


def fit_whitening(rows: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Up to ``components`` components of the vectors in ``vector``, all of length ``size``; those without variance are left out."""
    spark = rows.sparkSession
    n, sums, scatter = scatter_matrix(rows, size)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if n else []
    if not roots:
        return Whitening(n, sums, np.empty((0, size)), np.empty(0), np.empty(0), 0.0)
    spaces = _in_tasks(spark, len(roots), lambda i: null_space(scatter, roots[i]).tolist(), "array<array<double>>")
    axes = np.array([axis for space in spaces for axis in space])[:components]
    of_root = [Fraction(r.value, 1 << r.bits) for r in roots for _ in range(r.count)][:components]
    variances = np.array([float(r / n**2) for r in of_root])
    explained = np.array([float(r / int(np.trace(scatter))) for r in of_root])
    covariance = np.array([[float(Fraction(int(v), n * n)) for v in row] for row in scatter])
    white = axes / np.sqrt(variances)[:, None]
    error = float(np.abs(white @ covariance @ white.T - np.eye(len(axes))).max())
    return Whitening(n, sums, axes, variances, explained, error)


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    return F.expr(f"size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND abs(x) < double('infinity'))")


def whitened_vectors(
    rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's place along the component in standard deviations,
    ``explained`` the component's share of all variance, ``n`` the number of vectors,
    ``deviation`` n squared times the vector's squared distance from the mean (NULL if it
    exceeds a long), and ``identity_error`` the greatest difference between the covariance
    of the whitened values and the identity.

    Vectors that are NULL, empty or hold NULL or non-finite numbers are left out, as are those
    of another length than most. Components without variance are left out, so equal vectors
    or a single one give no rows. Repeated rows count each time.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    vectors = vectors.where(F.size("vector") == size)
    model = fit_whitening(vectors, size, components)
    count = len(model.axes)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if count else ():
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                white, apart = model.apply(part["vector"].flatten().to_numpy().reshape(-1, size))
                n, each = len(part) * count, np.repeat(np.arange(len(part)), count)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(n, model.n)), pa.array(apart, pa.int64()).take(pa.array(each)), pa.array(white.ravel()),
                     pa.array(np.tile(model.explained, len(part))), pa.array(np.full(n, model.identity_error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = dict(rows.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(spread, schema)


def run_whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every vector along the 32 strongest components of all vectors."""
    return whitened_vectors(spark.read.parquet(f"{location}/embeddings.parquet"))
