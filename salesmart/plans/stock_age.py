"""Which deliveries an outlet's returned pieces came from, and how long they lay there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.plans.tracing import settled_batches
from salesmart.sources.tables import SourceTables

PAIR = ("customer_id", "product_id")
KNOWN = "customer_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL"


def returned_stock_age(src: SourceTables) -> DataFrame:
    """Per returned line and delivered batch: pieces that came from it, first in first out, and their days in trade.

    An outlet's pieces of a product are numbered in order of delivery, and each return takes
    the next numbers, as far as they were delivered by then. So deliveries and returns are
    both spans on one line, and the spans between neighbouring ends belong to one of each.
    Pieces without an earlier delivery have no batch. Nothing is joined on outlet and
    product, so many deliveries and returns of one pair cost no more than sorting them.
    """
    sold = settled_batches(src, "batch_id", "product_id", "pieces_delivered").selectExpr(
        *PAIR, "delivery_date AS day", "batch_id", "CAST(NULL AS bigint) AS line_id", "CAST(pieces_delivered AS bigint) AS pieces"
    )
    headers = src.return_headers.selectExpr("invoice_id", "customer_id", "invoice_date AS day")
    returned = src.return_lines.join(headers, "invoice_id").where("pieces_delivered > 0").selectExpr(
        *PAIR, "day", "CAST(NULL AS bigint) AS batch_id", "line_id", "CAST(pieces_delivered AS bigint) AS pieces"
    )
    # Deliveries of a day come before its returns.
    by_day = W.partitionBy(*PAIR).orderBy("day", F.col("batch_id").isNull(), "batch_id", "line_id")
    so_far = by_day.rowsBetween(W.unboundedPreceding, W.currentRow)
    events = sold.where(f"pieces > 0 AND {KNOWN}").unionByName(returned.where(KNOWN))
    is_return = F.col("line_id").isNotNull()
    events = events.select(
        "*",
        F.sum(F.when(~is_return, F.col("pieces")).otherwise(0)).over(so_far).alias("delivered"),
        F.sum(F.when(is_return, F.col("pieces")).otherwise(0)).over(so_far).alias("asked"),
    )
    # Pieces asked for in vain lower what later returns have taken.
    spare = F.min(F.when(is_return, F.col("delivered") - F.col("asked"))).over(so_far)
    events = events.withColumn("end", F.when(is_return, F.col("asked") + F.least(F.lit(0), spare)).otherwise(F.col("delivered")))
    taken_before = F.coalesce(F.max(F.when(is_return, F.col("end"))).over(by_day.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    events = events.withColumn("found", F.when(is_return, F.col("end") - taken_before))

    downward = W.partitionBy(*PAIR).orderBy(F.desc("end"))
    owner = downward.rangeBetween(W.unboundedPreceding, W.currentRow)
    owners = {c: F.last(c, ignorenulls=True).over(owner) for c in ("batch_id", "line_id")}
    days = {
        "delivered_on": F.last(F.when(~is_return, F.col("day")), ignorenulls=True).over(owner),
        "returned_on": F.last(F.when(is_return, F.col("day")), ignorenulls=True).over(owner),
    }
    length = F.col("end") - F.coalesce(F.lead("end").over(downward), F.lit(0))
    spans = events.where("found IS NULL OR found > 0").select(
        *(c.alias(name) for name, c in (owners | days).items()), length.alias("pieces")
    ).where("line_id IS NOT NULL AND batch_id IS NOT NULL AND pieces > 0")
    matched = spans.selectExpr("line_id", "batch_id", "pieces", "datediff(returned_on, delivered_on) AS days_in_trade")
    missing = events.where("pieces > found").selectExpr("line_id", "pieces - found AS pieces")
    missing = missing.unionByName(returned.where(f"NOT ({KNOWN})").select("line_id", "pieces"))
    return matched.unionByName(missing, allowMissingColumns=True)


def run_returned_stock_age(spark: SparkSession, location: str) -> DataFrame:
    return returned_stock_age(SourceTables(spark, location))
