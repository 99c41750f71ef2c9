"""Following goods between outlets: recalls of production batches and origins of loose returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.columns import is_settled
from salesmart.sources.tables import SourceTables


def settled_batches(src: SourceTables, *columns: str) -> DataFrame:
    """Batches of settled, existing sale invoices with their invoice, outlet and delivery date."""
    headers = src.invoice_headers.where(is_settled()).select("invoice_id", "customer_id", "delivery_date")
    lines = src.invoice_lines.select("line_id", "invoice_id").join(headers, "invoice_id")
    return src.invoice_batches.select("line_id", *columns).join(lines, "line_id")


def batch_recall_trace(src: SourceTables) -> DataFrame:
    """Pieces sold, returned and remaining per product, production batch and outlet.

    Batch codes are compared without case and outer white space. A return that names a
    sale counts by its batches, any other by its lines. NULL keys form groups of their own.
    """
    item = ("product_id", "batch_code", "pieces_delivered")
    sold = settled_batches(src, *item).select(
        *item[:2], "customer_id", F.col("pieces_delivered").alias("sold"), F.lit(None).cast("int").alias("returned"), "delivery_date"
    )
    headers = src.return_headers.select("invoice_id", "customer_id", "sale_invoice_id")
    named = headers.where(F.col("sale_invoice_id").isNotNull()).join(src.return_lines.select("invoice_id", "line_id"), "invoice_id")
    back = src.return_batches.select("line_id", *item).join(named, "line_id").select(*item, "customer_id")
    loose = src.return_lines.select("invoice_id", *item).join(headers.where(F.col("sale_invoice_id").isNull()), "invoice_id")
    returned = back.union(loose.select(*item, "customer_id")).select(
        *item[:2], "customer_id", F.lit(None).cast("int"), "pieces_delivered", F.lit(None).cast("date")
    )
    code = F.upper(F.regexp_replace("batch_code", r"^\s+|\s+$", ""))
    out = sold.union(returned).withColumn("batch_code", code).groupBy("product_id", "batch_code", "customer_id").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).alias("sold_pieces"),
        F.coalesce(F.sum("returned"), F.lit(0)).alias("returned_pieces"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )
    remaining = (F.col("sold_pieces") - F.col("returned_pieces")).alias("remaining_pieces")
    return out.select(
        "product_id", "batch_code", "customer_id", "sold_pieces", "returned_pieces", remaining, "first_delivery", "last_delivery"
    )


def unmatched_return_origins(src: SourceTables) -> DataFrame:
    """For each returned line that names no sale, the outlet's latest earlier delivery of the product.

    Sales are reduced to one invoice per outlet, product and day, and return dates to
    distinct days, so that a window never holds more than two rows per calendar day.
    """
    headers = src.return_headers.where(F.col("sale_invoice_id").isNull())
    lines = src.return_lines.select("line_id", "invoice_id", "product_id", F.col("pieces_delivered").alias("returned_pieces"))
    lines = lines.join(headers.select("invoice_id", "customer_id", F.col("invoice_date").alias("day")), "invoice_id")
    keys = ["customer_id", "product_id", "day"]
    asked = lines.select(*keys).where("customer_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL").distinct()
    sales = (
        settled_batches(src, "product_id", "pieces_delivered")
        .where("pieces_delivered > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND delivery_date IS NOT NULL")
        .withColumnRenamed("delivery_date", "day")
        .groupBy(*keys, "invoice_id").agg(F.sum("pieces_delivered").alias("pieces"))
        .groupBy(*keys).agg(F.max(F.struct("day", "invoice_id", "pieces")).alias("sale"))
    )
    both = sales.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = W.partitionBy("customer_id", "product_id").orderBy("day").rangeBetween(W.unboundedPreceding, W.currentRow)
    answers = both.withColumn("sale", F.max("sale").over(so_far)).where("asked").drop("asked")
    return lines.join(answers, keys, "left").select(
        "line_id",
        "returned_pieces",
        F.col("sale.invoice_id").alias("likely_invoice_id"),
        F.datediff("day", "sale.day").alias("days_since_sale"),
        F.col("sale.pieces").alias("sold_pieces"),
    )


def run_batch_recall_trace(spark: SparkSession, location: str) -> DataFrame:
    return batch_recall_trace(SourceTables(spark, location))


def run_unmatched_return_origins(spark: SparkSession, location: str) -> DataFrame:
    return unmatched_return_origins(SourceTables(spark, location))
