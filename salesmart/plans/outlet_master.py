"""One master record per real shop, from the outlets that were registered for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY_SUM, is_settled
from salesmart.plans.documents import line_totals
from salesmart.plans.outlets import duplicate_outlet_groups
from salesmart.session import fresh_folder
from salesmart.sources.tables import SourceTables

CHOSEN = ("outlet_name", "channel", "sub_channel")


def master_ids(src: SourceTables) -> DataFrame:
    """Every outlet with the smallest id that its shop is registered under."""
    groups = duplicate_outlet_groups(src).select("customer_id", "group_id")
    ids = src.outlets.select("customer_id").join(groups, "customer_id", "left")
    return ids.select("customer_id", F.coalesce("group_id", "customer_id").alias("master_id"))


def shop_records(src: SourceTables, ids: DataFrame) -> DataFrame:
    """Registrations merged into one row per shop, with the settled deliveries of them all.

    Names and channels are chosen one by one: each comes from the registration that was delivered
    to last, of those that have a value. Ties go to the smaller id.
    """
    invoices = src.invoice_headers.where(is_settled() & F.col("delivery_date").isNotNull())
    sales = invoices.join(line_totals(src), "invoice_id", "left").groupBy("customer_id").agg(
        F.max("delivery_date").alias("last_date"), F.count("*").alias("invoices"), F.sum("line_net").alias("net_amount")
    )
    titles = {c: F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit("")) for c in CHOSEN}
    rows = src.outlets.withColumns(titles).join(ids, "customer_id").join(sales, "customer_id", "left")
    # NULL dates come last, and ~id falls as the id rises.
    newest = F.struct("last_date", F.bitwise_not("customer_id"))
    return rows.groupBy("master_id").agg(
        F.count("*").alias("registrations"),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in CHOSEN),
        F.min("opened_date").alias("opened_date"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY_SUM).alias("net_amount"),
    )


def publish_outlet_master(src: SourceTables, root: str) -> DataFrame:
    """Writes ``<root>/outlet_ids`` (old id to master id) and ``<root>/shops``; returns the shops.

    Each publication takes a new folder, so readers of an earlier one are not disturbed.
    """
    spark = src.spark
    master_ids(src).write.parquet(f"{root}/outlet_ids")
    shop_records(src, spark.read.parquet(f"{root}/outlet_ids")).write.parquet(f"{root}/shops")
    return spark.read.parquet(f"{root}/shops")


def run_outlet_master(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    return publish_outlet_master(SourceTables(spark, location), root or fresh_folder(spark, "outlet-master"))
