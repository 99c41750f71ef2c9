"""Nearest vectors by inner product, found with cross-polytope hashes.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform)
turns each vector, and the vector belongs to the signed axis nearest to it. That is its
bucket in one table; several rotations give several tables. A query probes the buckets
whose axes lie nearest to it, and everything in them is compared with it exactly.

Vectors need not have unit length: one more coordinate fills each up to the greatest
length, after which the nearest by angle are those with the largest inner products.

Neighbouring buckets travel together, so a query is sent once to each such slot and not
once to each bucket. A slot with many rows is dealt into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

TABLES = 3
#: Share of a table's buckets that a query looks into. Vectors without any clusters need so many.
PROBED = 0.32
#: Slots of a table.
SLOTS = 8
#: Numbers of the vectors that one task holds at once, and scores that it compares at once.
VALUES_AT_ONCE, SCORES_AT_ONCE = 1 << 24, 1 << 22
#: Up to this length of vectors, the table of slots has at most some million rows and is broadcast.
LONGEST_BROADCAST = 50_000


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector lies to each signed axis after the rotation of ``table``.

    The result has twice as many columns as the next power of two has coordinates.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned = turned * flips
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), size)
            half *= 2
    return np.hstack([turned, -turned])


def _by_length(vectors: pd.Series, found) -> pd.Series:
    """Calls ``found`` with a matrix for each length of vector; its rows come back in their places."""
    out = np.empty(len(vectors), object)
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for place, row in zip(at, found(np.stack(vectors.iloc[at].to_list()).astype(float))):
            out[place] = row
    return pd.Series(out)


def buckets_of(vector: str, longest: float, tables: int) -> Column:
    """One bucket per table; buckets are numbered through all tables."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        def found(rows: np.ndarray) -> np.ndarray:
            rows = rows / longest
            rest = np.sqrt(np.maximum(0, 1 - (rows**2).sum(axis=1)))
            near = [signed_axes(np.column_stack([rows, rest]), t) for t in range(tables)]
            return np.stack([n.argmax(axis=1) + t * n.shape[1] for t, n in enumerate(near)], 1)

        return _by_length(vectors, found)

    return nearest(vector)


def probes_of(vector: str, tables: int, probed: float) -> Column:
    """The buckets that a query looks into: in each table, the share ``probed`` with the nearest axes."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        def found(rows: np.ndarray) -> np.ndarray:
            near = [signed_axes(np.column_stack([rows, np.zeros(len(rows))]), t) for t in range(tables)]
            width = near[0].shape[1]
            most = int(np.ceil(width * probed))
            return np.hstack([np.argsort(-n, axis=1, kind="stable")[:, :most] + t * width for t, n in enumerate(near)])

        return _by_length(vectors, found)

    return nearest(vector)


class _Part:
    """The vectors of one part of a slot, by bucket."""

    def __init__(self, ids: np.ndarray, buckets: np.ndarray, vectors: np.ndarray):
        order = np.argsort(buckets, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        names, starts = np.unique(buckets[order], return_index=True)
        self.places = {b: slice(x, y) for b, x, y in zip(names.tolist(), starts, [*starts[1:], len(order)])}

    def nearest(self, ids: np.ndarray, probes: list[list[int]], queries: np.ndarray, k: int) -> Iterator[tuple]:
        """For each query, its id and the ids and scores of the ``k`` best in the buckets that it probes."""
        asked: dict[int, list[int]] = {}
        for row, buckets in enumerate(probes):
            for bucket in buckets:
                asked.setdefault(bucket, []).append(row)
        near = np.full((len(ids), len(self.ids)), -np.inf)
        for bucket, rows in asked.items():
            if bucket in self.places:
                at = self.places[bucket]
                near[rows, at] = queries[rows] @ self.vectors[at].astype(float).T
        near[ids[:, None] == self.ids] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if len(self.ids) > k else np.full(len(ids), -np.inf)
        # Products of matrices round by place; equal vectors must get equal scores.
        least = least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))
        for row, limit in enumerate(least):
            at = np.flatnonzero((near[row] >= limit) & (near[row] > -np.inf))
            scores = (self.vectors[at] * queries[row]).sum(axis=1)
            best = np.lexsort((self.ids[at], -scores))[:k]
            yield int(ids[row]), self.ids[at][best], scores[best]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by part, the part's vectors before its queries."""
        current, held, part = None, [], None
        for batch in batches:
            places = np.column_stack([batch[c].to_numpy() for c in ("size", "slot", "part")])
            asks = batch["probes"].is_valid().to_numpy(zero_copy_only=False)
            runs = np.flatnonzero(np.any(places[1:] != places[:-1], axis=1) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *runs], [*runs, len(asks)]):
                if a == b:
                    continue
                if (place := tuple(places[a])) != current:
                    current, held, part = place, [], None
                rows = batch.slice(a, b - a)
                ids, vectors = rows["id"].to_numpy(), rows["vector"].flatten().to_numpy().reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids, rows["bucket"].to_numpy(), vectors))
                elif held:
                    part = part or _Part(*map(np.concatenate, zip(*held)))
                    probes, step = rows["probes"].to_pylist(), max(1, SCORES_AT_ONCE // len(part.ids))
                    found = [
                        x for i in range(0, len(ids), step)
                        for x in part.nearest(ids[i : i + step], probes[i : i + step], vectors[i : i + step].astype(float), k)
                    ]
                    ends = np.cumsum([0] + [len(near) for _, near, _ in found]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [np.array([q for q, _, _ in found], np.int64),
                         *(pa.ListArray.from_arrays(ends, np.concatenate([f[i] for f in found])) for i in (1, 2))],
                        ["query_id", "vec_ids", "scores"],
                    )

    return search


def _found(buckets: DataFrame, queries: DataFrame, k: int, most: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of up to ``k`` vectors for each query in each part that it probes.

    ``most`` is the greatest length of vectors, which bounds the number of slots.
    """
    # An axis and those beside it share a slot; vectors of other lengths never meet.
    axes = "2 * cast(pow(2, ceil(log2(size + 1))) AS int)"
    slot = f"{{}} div greatest(1, {axes} div {SLOTS})"
    rows = buckets.withColumn("bucket", F.explode("buckets")).withColumn("slot", F.expr(slot.format("bucket")))
    crowded = rows.groupBy("size", "slot").agg(F.expr(f"cast(ceil(count(*) * size / {VALUES_AT_ONCE}) AS int)").alias("parts"))
    if most <= LONGEST_BROADCAST:
        crowded = F.broadcast(crowded)
    rows = rows.join(crowded, ["size", "slot"]).select(
        "size", "slot", F.expr("cast(pmod(xxhash64(id), parts) AS int)").alias("part"), "id", "vector", "bucket",
        F.lit(None).cast("array<int>").alias("probes"),
    )
    sent = queries.withColumn("slot", F.explode(F.expr(f"array_distinct(transform(probes, b -> {slot.format('b')}))")))
    asked = sent.join(crowded, ["size", "slot"]).select(
        "size", "slot", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "id", "vector", F.lit(-1).alias("bucket"),
        F.expr(f"filter(probes, b -> {slot.format('b')} = slot)").alias("probes"),
    )
    dealt = rows.unionByName(asked).repartition("size", "slot", "part")
    found = dealt.sortWithinPartitions("size", "slot", "part", F.col("probes").isNotNull()).mapInArrow(
        _search(k), "query_id bigint, vec_ids array<bigint>, scores array<double>"
    )
    # One row per query and part travels, and only once: what follows groups by query.
    return found.repartition("query_id").selectExpr("query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what several tables and parts have found for each query, each once."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score"
    ).where(F.col("rank") <= k)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` and its ``size`` of rows that can be compared."""
    whole = "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    named = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    return named.where(f"id IS NOT NULL AND {whole}").withColumn("size", F.size("vector"))


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, probed: float = PROBED,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks count from 1, ties go to the smaller id. Most true neighbours are found, not all;
    a query that finds fewer than ``k`` looks into every bucket. Rows and queries take no
    part if their id is NULL or their vector is NULL, empty or zero or holds NULL or
    non-finite numbers. Vectors are compared with those of the same length. A query never
    finds its own id. If an id has several vectors, its best score counts.
    """
    rows, queries = (usable_vectors(x, id_col, vector_col) for x in (rows, queries))
    length = F.sqrt(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))"))
    longest, most = rows.agg(F.coalesce(F.max(length), F.lit(1.0)), F.coalesce(F.max("size"), F.lit(0))).first()
    buckets = stored(rows.withColumn("buckets", buckets_of("vector", longest, tables)), "vector-buckets")
    found = _best(_found(buckets, queries.withColumn("probes", probes_of("vector", tables, probed)), k, most), k)
    found = stored(found, "neighbours")
    short = queries.join(found.where(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    first = buckets.withColumn("buckets", F.slice("buckets", 1, 1))
    return _best(found.drop("rank").unionByName(_found(first, short.withColumn("probes", probes_of("vector", 1, 1.0)), k, most)), k)


def run_nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    rows = spark.read.parquet(f"{location}/embeddings.parquet")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
