"""Products bought together: pair support, confidence and lift on settled sale invoices.

A pair cannot be on more baskets than either of its products. So products below the
least number of baskets are dropped first, which loses no pair, and the rest are joined
with themselves by basket and counted with partial aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import is_settled
from salesmart.functions.periods import DateWindow
from salesmart.session import stored
from salesmart.sources.tables import SourceTables


def basket_items(src: SourceTables, win: DateWindow) -> DataFrame:
    """Distinct (invoice, product) of settled sale invoices delivered in the window."""
    h = src.invoice_headers.where(win.contains("delivery_date") & is_settled()).select("invoice_id")
    lines = src.invoice_lines.select("line_id", "invoice_id").join(h, "invoice_id")
    items = src.invoice_batches.where(F.col("product_id").isNotNull()).select("line_id", "product_id")
    return items.join(lines, "line_id").select("invoice_id", "product_id").distinct()


def basket_pairs(src: SourceTables, win: DateWindow, min_invoices: int = 20) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` common baskets; none if there are no baskets."""
    items = stored(basket_items(src, win), "basket-items")
    baskets = items.select(F.count_distinct("invoice_id").cast("double").alias("baskets"))
    single = items.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_invoices)
    common = items.join(single, "product_id")
    a = common.select("invoice_id", F.col("product_id").alias("product_a"))
    b = common.select("invoice_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "invoice_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("pair_invoices"))
    return (
        pairs.where(F.col("pair_invoices") >= min_invoices)
        .join(single.toDF("product_a", "n_a"), "product_a")
        .join(single.toDF("product_b", "n_b"), "product_b")
        .withColumn("total", F.lit(baskets.first()[0]))
        .selectExpr(
            "product_a", "product_b", "pair_invoices", "pair_invoices / total AS support", "pair_invoices / n_a AS confidence_ab",
            "pair_invoices / n_b AS confidence_ba", "(pair_invoices / total) / ((n_a / total) * (n_b / total)) AS lift",
        )
    )


def run_basket_pairs(
    spark: SparkSession,
    location: str,
    win_start: date | None = None,
    win_end: date | None = None,
    min_invoices: int = 20,
) -> DataFrame:
    src = SourceTables(spark, location)
    return basket_pairs(src, src.window(win_start, win_end), min_invoices)
