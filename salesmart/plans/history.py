"""Month-to-date net value as each daily refresh reported it, beside what all uploads give now.

Invoices that reach the server late change figures that were already reported. A daily run
sees a row from the day after both its delivery and its upload on, and its window starts
with the month. So within a month both figures only grow by what becomes visible each day:
the rows are reduced to daily increments, and running totals over a month's run dates
give every run without reading its window again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import above_noise, is_settled
from salesmart.functions.periods import DateWindow, month_to_date
from salesmart.session import fresh_folder
from salesmart.sinks import REPORTED, MartStore
from salesmart.sources.schemas import REPORTED_SCHEMA
from salesmart.sources.tables import SourceTables

MEASURES = ("reported_net", "current_net", "reported_invoices", "current_invoices")


def reportable_values(src: SourceTables, win: DateWindow) -> DataFrame:
    """Signed net value of every reportable row, with the first run dates that cover it and that see it.

    Promotions change no net value, so they are not read. ``seen`` is NULL for sales without
    an upload time; returns have none and are seen at once.
    """
    covered = F.date_add("delivery_date", 1)
    shape = ["invoice_id", "distribution_id", "invoice_code", "delivery_date", covered.alias("covered")]
    uploaded = F.date_add(F.to_date("synced_at"), 1)
    sales = src.invoice_headers.where(win.contains("delivery_date") & is_settled()).select(
        *shape, F.when(F.col("synced_at").isNotNull(), F.greatest(covered, uploaded)).alias("seen")
    )
    sale_lines = src.invoice_lines.where(above_noise("net_amount")).select("invoice_id", "line_id")
    sold = src.invoice_batches.where(above_noise("net_amount")).select("line_id", "net_amount")

    returns = src.return_headers.where(win.contains("invoice_date")).withColumn("delivery_date", F.col("invoice_date"))
    returns = returns.select(*shape, covered.alias("seen"), "sale_invoice_id")
    named, unnamed = (returns.where(x).drop("sale_invoice_id") for x in ("sale_invoice_id IS NOT NULL", "sale_invoice_id IS NULL"))
    return_lines = src.return_lines.select("invoice_id", "line_id", "net_amount")
    returned = src.return_batches.select("line_id", "net_amount")

    values = ["distribution_id", "invoice_code", "delivery_date", "covered", "seen"]
    back = [*values, (-F.col("net_amount")).alias("net_amount")]
    return (
        sales.join(sale_lines, "invoice_id").join(sold, "line_id").select(*values, "net_amount")
        .unionByName(named.join(return_lines.drop("net_amount"), "invoice_id").join(returned, "line_id").select(*back))
        .unionByName(unnamed.join(return_lines, "invoice_id").select(*back))
    )


def as_reported_history(src: SourceTables, first_run: date, last_run: date) -> DataFrame:
    """One row per run date and distributor with reportable rows in the run's month-to-date window."""
    win = DateWindow(month_to_date(first_run).start, last_run - timedelta(days=1))
    group = ["distribution_id", "last_run"]
    codes = (
        reportable_values(src, win)
        .withColumn("last_run", F.date_add(F.last_day("delivery_date"), 1))
        .groupBy(*group, "invoice_code", "covered", "seen")
        .agg(F.sum("net_amount").alias("net"))
    )
    first = codes.groupBy(*group, "invoice_code").agg(F.min("covered").alias("covered"), F.min("seen").alias("seen"))
    runs = codes.groupBy(*group).agg(F.min("covered").alias("first_run"))
    runs = runs.select(*group, F.explode(F.sequence("first_run", "last_run")).alias("run_date"))

    def increments(rows: DataFrame, day: str, **given: Column) -> DataFrame:
        return rows.select(*group, F.col(day).alias("run_date"), *(given.get(m, F.lit(0)).cast(REPORTED_SCHEMA[m].dataType).alias(m) for m in MEASURES))

    counted = F.col("invoice_code").isNotNull().cast("int")
    grown = (
        increments(runs, "run_date")
        .unionByName(increments(codes, "covered", current_net=F.col("net")))
        .unionByName(increments(codes, "seen", reported_net=F.col("net")))
        .unionByName(increments(first, "covered", current_invoices=counted))
        .unionByName(increments(first, "seen", reported_invoices=counted))
        .where("run_date <= last_run")
        .groupBy(*group, "run_date")
        .agg(*(F.sum(m).alias(m) for m in MEASURES))
    )
    so_far = Window.partitionBy(*group).orderBy("run_date")
    totals = {m: F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(REPORTED_SCHEMA[m].dataType) for m in MEASURES}
    return grown.withColumns(totals).where(F.col("run_date").between(first_run, last_run)).select(*REPORTED_SCHEMA.fieldNames())


def run_as_reported_history(
    spark: SparkSession,
    location: str,
    first_run: date | None = None,
    last_run: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Replaces the run dates in the table under ``root`` and returns them as stored.

    Without dates, the runs are those of the days after the oldest to the newest business date.
    """
    src = SourceTables(spark, location)
    span = src.window(first_run and first_run - timedelta(days=1), last_run and last_run - timedelta(days=1))
    runs = DateWindow(span.start + timedelta(days=1), span.end + timedelta(days=1))
    store = MartStore(spark, root or fresh_folder(spark, "as-reported"))
    return store.replace_date_range(as_reported_history(src, *runs), runs, REPORTED)
