"""Exact components against a plain eigensolver, and the parts against small known cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.whitening import characteristic_mod, characteristic_polynomial, largest_roots, primes, roots_above, whitened_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def test_polynomial_and_roots_of_known_matrices(spark):
    # Roots 9, 4, 4 and 0: one of them double.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = (turn @ np.diag([9, 4, 4, 0]) @ turn.T).astype(object)  # roots 36, 16, 16, 0
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -36 * 16 * 16, 2 * 36 * 16 + 16 * 16, -68, 1]
    assert [roots_above(polynomial, x) for x in (0, 15, 16, 35, 36)] == [3, 3, 1, 1, 0]
    roots = largest_roots(polynomial, 4)
    assert [(round(r.value / 2**r.bits, 12), r.count) for r in roots] == [(36, 1), (16, 2)]


def test_polynomials_modulo_a_prime():
    p = next(primes())
    rng = np.random.default_rng(3)
    for size in (1, 2, 5):
        matrix = rng.integers(-9, 9, (size, size))
        expected = np.rint(np.poly(matrix.astype(float))).astype(int)[::-1] % p
        assert characteristic_mod(matrix, p).tolist() == expected.tolist()


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_matches_a_plain_eigensolver(spark, scale):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 6)) * [5, 4, 3, 2, 1, 0] * scale
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA), 4).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * vectors)
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    values = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-8)
    assert np.allclose(values.T @ values / 80, np.eye(4), atol=1e-9)
    assert np.allclose(got["explained"][:4], variances[::-1][:4] / variances.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {80}
    exact = [sum((80 * int(a) - int(s)) ** 2 for a, s in zip(row, whole.sum(axis=0))) for row in whole]
    assert got["deviation"][::4].tolist() == exact if scale == 1 else got["deviation"].isna().all()


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    good = [[0.0, 1.0], [1.0, 0.0], [1.0, 0.0]]
    rows = spark.createDataFrame(list(enumerate(odd + good)), SCHEMA).withColumns({"n": F.lit("mine"), "vector": F.lit(1)})
    got = whitened_vectors(rows).collect()
    assert {(r["vec_id"], r["component"], r["n"]) for r in got} == {(6, 1, 3), (7, 1, 3), (8, 1, 3)}


def test_nothing_varies(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert whitened_vectors(same).count() == whitened_vectors(same.limit(0)).count() == 0
