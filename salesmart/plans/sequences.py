"""What outlets buy after what: frequent sequences of products of any length."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.periods import DateWindow
from salesmart.plans.tracing import settled_batches
from salesmart.session import stored
from salesmart.sources.tables import SourceTables


def purchase_sequences(src: SourceTables, win: DateWindow, max_gap_days: int = 30, min_share: float = 0.2) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of all buying outlets follow.

    An outlet follows a sequence if it buys the products in that order, each on a later day than
    the one before and at most ``max_gap_days`` after it. Sequences grow by one product at a
    time. Only frequent ones can grow, and only by a product that often follows their last one.
    For each outlet the days on which a sequence can end are kept, since a later end may reach
    a purchase that an earlier one doesn't. ``confidence`` is the share of outlets that go on to the
    last product among those that follow the sequence before it.
    """
    rows = settled_batches(src, "product_id").where(win.contains("delivery_date") & F.expr("customer_id IS NOT NULL AND product_id IS NOT NULL"))
    bought = stored(rows.selectExpr("customer_id", "product_id", "unix_date(delivery_date) AS day").distinct(), "purchases")
    buyers = bought.agg(F.count_distinct("customer_id")).first()[0]
    followers = F.count_distinct("customer_id").alias("outlets")
    frequent = F.col("outlets") / F.lit(max(buyers, 1)) >= min_share

    counted = bought.groupBy(F.array("product_id").alias("products")).agg(followers).where(frequent)
    counted, found = stored(counted, "sequences"), []
    ends = bought.select("customer_id", F.array("product_id").alias("products"), "day")
    common = bought.join(counted.select(F.col("products")[0].alias("product_id")), "product_id", "left_semi")
    # Purchases within reach lie in the same stretch of days as the end, or in the next.
    later = stored(common.selectExpr("customer_id", "product_id AS next", "day AS next_day", f"day div {max_gap_days} AS stretch"), "later-purchases")
    steps = None
    while not counted.isEmpty():
        ends = ends.join(counted.select("products"), "products", "left_semi")
        reach = ends.withColumn("stretch", F.explode(F.expr(f"array(day div {max_gap_days}, day div {max_gap_days} + 1)")))
        grown = reach.join(later, ["customer_id", "stretch"]).where(f"next_day > day AND next_day <= day + {max_gap_days}")
        if steps is not None:
            grown = grown.withColumn("last", F.element_at("products", -1)).join(steps, ["last", "next"], "left_semi")
        ends = grown.select("customer_id", F.concat("products", F.array("next")).alias("products"), F.col("next_day").alias("day"))
        ends = stored(ends.distinct(), "sequence-ends")
        before = counted.select(F.col("products").alias("start"), F.col("outlets").alias("started"))
        longer = ends.groupBy("products").agg(followers).where(frequent)
        longer = longer.withColumn("start", F.slice("products", F.lit(1), F.size("products") - 1)).join(before, "start")
        counted = stored(longer.selectExpr("products", "outlets", f"outlets / {max(buyers, 1)} AS share", "outlets / started AS confidence"), "sequences")
        found.append(counted)
        if steps is None:
            steps = counted.select(F.col("products")[0].alias("last"), F.col("products")[1].alias("next"))
    if not found:
        return bought.sparkSession.createDataFrame([], "products array<bigint>, outlets bigint, share double, confidence double")
    return reduce(DataFrame.unionByName, found)


def run_purchase_sequences(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None, max_gap_days: int = 30, min_share: float = 0.2
) -> DataFrame:
    src = SourceTables(spark, location)
    return purchase_sequences(src, src.window(win_start, win_end), max_gap_days, min_share)
