"""Distributed ranking and sampling helpers that never sort a whole table in one task.

``count_below`` gives, for every row, how many rows have a strictly smaller value.
Rows are first collapsed to distinct values with their counts (a hot value becomes
one row), distinct values are cut into ranges at approximate quantiles, range totals
give each range an offset, and only the values inside one range are ordered
together. The result is exact; the quantiles only balance the ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def count_below(
    df: DataFrame, value: str, out: str, ranges: int = 512, descending: bool = False
) -> DataFrame:
    """Adds ``out``: rows of ``df`` whose ``value`` is strictly smaller (larger if descending).

    NULL values get NULL and are not counted.
    """
    return df.join(rows_below(df, value, out, ranges, descending), value, "left").select(*df.columns, out)


def rows_below(df: DataFrame, value: str, out: str, ranges: int = 512, descending: bool = False) -> DataFrame:
    """Each distinct ``value`` with the number of rows that ``count_below`` states for it."""
    key = "_rank_key"
    base = df.withColumn(key, -F.col(value) if descending else F.col(value))
    counts = base.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_d", F.col(key).cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile("_d", probs, 0.001)))
    splits = [-float("inf")] + cuts + [float("inf")]
    counts = Bucketizer(splits=splits, inputCol="_d", outputCol="_range").transform(counts)
    totals = counts.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_n").over(W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = W.partitionBy("_range").orderBy(key).rowsBetween(W.unboundedPreceding, -1)
    below = counts.withColumn("_within", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    below = below.join(F.broadcast(offsets), "_range").select(
        (-F.col(key) if descending else F.col(key)).alias(value), (F.col("_offset") + F.col("_within")).cast("bigint").alias(out)
    )
    return below


def hashed_uniform(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random key per row, from the seed and the row's id columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_exact(
    df: DataFrame, strata: list[str], key: Column, wanted: Column, buckets: int = 4096
) -> DataFrame:
    """Keeps exactly ``wanted`` rows per stratum: those with the smallest ``key``.

    Keys are spread over ``buckets`` ranges; counting rows per (stratum, range) finds
    the range holding the cut, so only that one range of a stratum is ordered
    row by row. ``wanted`` must be constant within a stratum.
    """
    keyed = df.withColumns({"_key": key, "_want": wanted})
    spread = (F.col("_key").cast("double") + F.lit(2.0**63)) / F.lit(2.0**64 / buckets)
    keyed = keyed.withColumn("_bucket", F.least(F.floor(spread), F.lit(buckets - 1)).cast("int"))
    per = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(*strata).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    per = per.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    per = per.select(*[F.col(c).alias("_s_" + c) for c in strata], F.col("_bucket").alias("_s_bucket"), "_n", "_before")
    same = [keyed[c].eqNullSafe(per["_s_" + c]) for c in strata] + [keyed["_bucket"] == per["_s_bucket"]]
    marked = keyed.join(per, same).drop(*[f"_s_{c}" for c in strata], "_s_bucket")
    whole = marked.where(F.col("_before") + F.col("_n") <= F.col("_want"))
    edge = marked.where((F.col("_before") < F.col("_want")) & (F.col("_before") + F.col("_n") > F.col("_want")))
    in_edge = W.partitionBy(*strata, "_bucket").orderBy("_key", *df.columns)
    edge = edge.withColumn("_pos", F.row_number().over(in_edge)).where(
        F.col("_before") + F.col("_pos") <= F.col("_want")
    ).drop("_pos")
    helper = ["_key", "_want", "_bucket", "_n", "_before"]
    return whole.drop(*helper).unionByName(edge.drop(*helper))
