"""Found neighbours against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def exact(vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    return [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]


def test_recall_on_vectors_without_clusters(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.8, 1.2, (3000, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_vectors(rows, rows.where("vec_id % 50 = 0"), 10).toPandas()
    assert (got.groupby("query_id").size() == 10).all() and got["query_id"].nunique() == 60
    hits = sum(len(set(near["vec_id"]) & set(exact(vectors, q, 10))) for q, near in got.groupby("query_id"))
    assert hits >= 0.9 * 600
    assert np.allclose(got["score"], [(vectors[q] * vectors[v]).sum() for q, v in zip(got["query_id"], got["vec_id"])])
    best = got.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    assert best["rank"].tolist() == list(range(1, 11)) * 60


def test_equal_vectors_rank_by_id(spark):
    rows = [(i, [1.0, 2.0, 0.1]) for i in range(300)] + [(1000, [3.0, 6.0, 0.3])]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = nearest_vectors(frame, frame.where("vec_id IN (1, 299)"), 4).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [1000, 0, 2, 3, 1000, 0, 1, 2]


def test_odd_vectors_and_few_candidates(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.5]), (3, [0.0, -1.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [0.0, 0.0]), (9, [1.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("mine"), "bucket": F.lit(1)})
    got = nearest_vectors(frame, frame).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(1, 3), (1, 2), (2, 3), (2, 1), (3, 1), (3, 2)]
    assert nearest_vectors(frame.limit(0), frame).count() == nearest_vectors(frame, frame.limit(0)).count() == 0
