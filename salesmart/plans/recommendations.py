"""Products that an outlet is most likely to start buying, learned from what all outlets buy."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ranking import rows_below
from salesmart.plans.tracing import settled_batches
from salesmart.session import stored
from salesmart.sources.tables import SourceTables

RANK, ROUNDS, PENALTY, CONFIDENCE = 8, 8, 3.0, 2.0
#: Products whose factors are sent to all tasks together.
PRODUCTS_AT_ONCE = 100_000


def yearly_purchases(src: SourceTables, as_of: date) -> DataFrame:
    """On how many days each known outlet bought each known product in the year before ``as_of``."""
    bought = settled_batches(src, "product_id", "pieces_delivered").where(
        (F.col("pieces_delivered") > 0) & F.col("delivery_date").between(F.lit(as_of - timedelta(days=365)), F.lit(as_of - timedelta(days=1)))
    )
    known = bought.join(src.outlets.select("customer_id"), "customer_id", "left_semi").join(src.products.select("product_id"), "product_id", "left_semi")
    return known.groupBy("customer_id", "product_id").agg(F.count_distinct("delivery_date").alias("days"))


def _numbered(bought: DataFrame, column: str, name: str) -> DataFrame:
    """Running numbers for ids, because the factorisation takes small ones only."""
    ids = stored(bought.select(column).distinct(), "ids")
    return rows_below(ids, column, name).select(column, F.col(name).cast("int").alias(name))


def _best(products: list, top_n: int):
    """Scores a block of products for each outlet and passes on the best that it didn't buy."""
    ids = np.array([p.product_id for p in products])
    factors = np.array([p.features for p in products], float)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for customer, features, own in zip(*(batch[c] for c in ("customer_id", "features", "own"))):
                scores = factors @ features.values.to_numpy().astype(float)
                scores[np.isin(ids, own.values.to_numpy())] = -np.inf
                order = np.lexsort((ids, -scores))[:top_n]
                out += [(customer.as_py(), int(ids[i]), float(scores[i])) for i in order if scores[i] > -np.inf]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["customer_id", "product_id", "score"])

    return best


def outlet_recommendations(src: SourceTables, as_of: date, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products for each outlet that others bought in the last year but it didn't.

    A factorisation of all purchases gives outlets and products a few numbers each, and a
    score is the product of theirs. Outlets that bought everything get no rows.
    """
    from pyspark.ml.recommendation import ALS

    bought = stored(yearly_purchases(src, as_of), "purchases")
    found = bought.sparkSession.createDataFrame([], "customer_id bigint, product_id bigint, score double")
    if not bought.isEmpty():
        outlets, products = _numbered(bought, "customer_id", "outlet"), _numbered(bought, "product_id", "item")
        known = bought.join(outlets, "customer_id").join(products, "product_id")
        known = stored(known.select("outlet", "item", F.col("days").cast("float").alias("days")), "purchase-days")
        model = ALS(
            rank=RANK, maxIter=ROUNDS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=1,
            userCol="outlet", itemCol="item", ratingCol="days",
        ).fit(known)
        own = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("own"))
        asked = own.join(outlets, "customer_id").join(model.userFactors.withColumnRenamed("id", "outlet"), "outlet")
        asked = stored(asked.select("customer_id", "features", "own"), "outlet-factors")
        items = products.join(model.itemFactors.withColumnRenamed("id", "item"), "item").select("product_id", "features")
        for block in batched(items.toLocalIterator(), PRODUCTS_AT_ONCE):
            found = found.unionByName(stored(asked.mapInArrow(_best(list(block), top_n), found.schema), "recommendations"))
    rank = F.row_number().over(W.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")).alias("rank")
    return found.select("customer_id", "product_id", rank, "score").where(F.col("rank") <= top_n)


def run_outlet_recommendations(spark: SparkSession, location: str, as_of: date | None = None, top_n: int = 10) -> DataFrame:
    src = SourceTables(spark, location)
    return outlet_recommendations(src, as_of or src.business_dates().end + timedelta(days=1), top_n)
