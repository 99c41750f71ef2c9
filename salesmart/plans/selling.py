"""Selling decisions: which promotions pay, and which products an outlet could add."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY_SUM
from salesmart.functions.periods import DateWindow
from salesmart.plans.tracing import settled_batches
from salesmart.session import stored
from salesmart.sources.tables import SourceTables


def promotion_uplift(src: SourceTables) -> DataFrame:
    """Sales of each promotion's products while it ran, against as many days before.

    Sales are summed per product and day before promotions meet them, so a popular
    product costs a promotion no more rows than there are days.
    """
    apps = src.promo_applications.where("doc_type = 'sale'").select("promotion_id", "line_id", "batch_id")
    batches = src.invoice_batches.where("product_id IS NOT NULL").select("batch_id", "line_id", "product_id")
    by_batch = apps.where("batch_id IS NOT NULL").select("promotion_id", "batch_id").join(batches, "batch_id")
    by_line = apps.where("line_id IS NOT NULL").select("promotion_id", "line_id").join(batches, "line_id")
    promoted = by_batch.select("promotion_id", "product_id").union(by_line.select("promotion_id", "product_id")).distinct()
    daily = settled_batches(src, "product_id", "pieces_delivered", "net_amount").where("delivery_date IS NOT NULL")
    daily = daily.groupBy("product_id", "delivery_date").agg(
        F.sum("pieces_delivered").alias("pieces"), F.sum("net_amount").alias("net")
    )
    daily = stored(daily, "daily-product-sales")
    first, last = daily.agg(F.min("delivery_date"), F.max("delivery_date")).first()
    runs = src.promotions.where("start_date <= end_date").select(
        "promotion_id", "start_date", "end_date", F.expr("date_sub(start_date, datediff(end_date, start_date) + 1)").alias("base_start")
    )
    sales = daily.withColumnRenamed("product_id", "sold")
    near = (F.col("product_id") == F.col("sold")) & F.col("delivery_date").between(F.col("base_start"), F.col("end_date"))
    during = F.col("delivery_date") >= F.col("start_date")
    before = F.col("delivery_date") < F.col("start_date")

    def total(value: str, when, kind: str):
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast(kind)

    known = (F.col("base_start") >= F.lit(first)) & (F.col("end_date") <= F.lit(last))
    out = promoted.join(runs, "promotion_id").join(sales, near, "left").groupBy("promotion_id", "product_id").agg(
        total("pieces", during, "bigint").alias("promo_pieces"),
        total("pieces", before, "bigint").alias("base_pieces"),
        total("net", during, MONEY_SUM).alias("promo_net"),
        total("net", before, MONEY_SUM).alias("base_net"),
        F.coalesce(F.first(known), F.lit(False)).alias("comparable"),
    )
    uplift = F.when(F.col("base_pieces") > 0, F.col("promo_pieces") / F.col("base_pieces") - 1)
    return out.select(
        "promotion_id", "product_id", "promo_pieces", "base_pieces", "promo_net", "base_net", uplift.alias("uplift"), "comparable"
    )


def assortment_gaps(src: SourceTables, win: DateWindow, min_share: float = 0.5) -> DataFrame:
    """Products that an outlet does not buy but more than ``min_share`` of its peers do.

    Peers are buying outlets of the same distributor, channel and sub-channel.
    """
    bought = settled_batches(src, "product_id", "pieces_delivered").where(
        win.contains("delivery_date") & F.expr("pieces_delivered > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL")
    )
    bought = stored(bought.groupBy("customer_id", "product_id").agg(F.sum("pieces_delivered").alias("pieces")), "purchases")
    group = ["distribution_id", "channel", "sub_channel"]
    outlets = src.outlets.select("customer_id", *group).na.drop().join(bought, "customer_id", "left_semi")
    sizes = outlets.groupBy(*group).agg(F.count(F.lit(1)).alias("peers"))
    popular = bought.join(outlets, "customer_id").groupBy(*group, "product_id").agg(
        F.count(F.lit(1)).alias("peer_buyers"), F.sum("pieces").alias("pieces")
    )
    popular = popular.join(sizes, group).where(F.col("peer_buyers") > F.lit(min_share) * F.col("peers"))
    return outlets.join(popular, group).join(bought, ["customer_id", "product_id"], "left_anti").select(
        "customer_id",
        "product_id",
        "peers",
        "peer_buyers",
        (F.col("peer_buyers") / F.col("peers")).alias("peer_share"),
        (F.col("pieces") / F.col("peer_buyers")).alias("pieces_per_buyer"),
    )


def run_promotion_uplift(spark: SparkSession, location: str) -> DataFrame:
    return promotion_uplift(SourceTables(spark, location))


def run_assortment_gaps(
    spark: SparkSession, location: str, win_start: date | None = None, win_end: date | None = None, min_share: float = 0.5
) -> DataFrame:
    src = SourceTables(spark, location)
    return assortment_gaps(src, src.window(win_start, win_end), min_share)
