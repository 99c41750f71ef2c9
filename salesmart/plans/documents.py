"""Reports on sale and return documents read straight from the source tables.

These work at invoice, line or batch level rather than on staging rows: visit
lengths, settlement ageing, upload lateness, fill rates, prices and promotion reach.
Line and batch amounts are aggregated per invoice before they meet the headers, so
a header never multiplies with its lines.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import MONEY_SUM, is_settled, is_word
from salesmart.functions.periods import DateWindow
from salesmart.functions.ranking import hashed_uniform, sample_exact
from salesmart.operators.discounts import (
    batch_discount_buckets,
    line_discount_buckets,
    tagged_applications,
)
from salesmart.sources.tables import SourceTables


def _ym(c: str = "delivery_date") -> dict[str, Column]:
    return {"year": F.year(c), "month": F.month(c)}


def line_totals(src: SourceTables) -> DataFrame:
    """Per sale invoice: its line count and the sum of line net amounts (NULL if none)."""
    return src.invoice_lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(MONEY_SUM).alias("line_net")
    )


def visit_minutes() -> Column:
    """Visit length in minutes, NULL unless both times are set and completion is not before start."""
    s, e = F.col("order_start_time"), F.col("order_complete_time")
    ok = s.isNotNull() & e.isNotNull() & (e >= s)
    return F.when(ok, F.timestamp_diff("MICROSECOND", s, e) / F.lit(60_000_000.0))


def order_booker_productivity(src: SourceTables, win: DateWindow) -> DataFrame:
    h = src.invoice_headers.where(
        win.contains("delivery_date") & is_settled() & F.col("order_booker_id").isNotNull()
    )
    h = h.join(line_totals(src), "invoice_id", "left").withColumns(_ym())
    out = h.groupBy("order_booker_id", "year", "month").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.count_distinct("customer_id").alias("outlets"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("line_net"), F.lit(0)).cast(MONEY_SUM).alias("net_amount"),
        F.avg(visit_minutes()).alias("visit_minutes_avg"),
    )
    return out.select(
        "order_booker_id",
        "year",
        "month",
        "invoices",
        "outlets",
        "lines",
        "net_amount",
        (F.col("lines") / F.col("invoices")).cast("double").alias("lines_per_invoice"),
        "visit_minutes_avg",
    )


def approx_invoice_quantiles(src: SourceTables, win: DateWindow, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of settled invoice value."""
    h = src.invoice_headers.where(win.contains("delivery_date") & is_settled())
    v = h.join(line_totals(src), "invoice_id").where(F.col("line_net").isNotNull()).withColumns(_ym())
    q = F.percentile_approx(F.col("line_net").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = v.groupBy("distribution_id", "year", "month").agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("_q")
    )
    return out.select(
        "distribution_id",
        "year",
        "month",
        "invoices",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def invoice_audit_sample(
    src: SourceTables, win: DateWindow, fraction: float = 0.02, seed: int = 7
) -> DataFrame:
    """Exactly max(1, round(fraction × n)) settled invoices per distributor and month."""
    h = (
        src.invoice_headers.where(win.contains("delivery_date") & is_settled())
        .select("invoice_id", "distribution_id", *[v.alias(k) for k, v in _ym().items()])
    )
    strata = ["distribution_id", "year", "month"]
    sizes = h.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_size"))
    wanted = F.greatest(F.lit(1), F.round(F.lit(Decimal(str(fraction))) * F.col("stratum_size"))).cast("bigint")
    sizes = sizes.withColumn("_want", wanted)
    sizes = sizes.select(*[F.col(c).alias("_z_" + c) for c in strata], "stratum_size", "_want")
    sized = h.join(sizes, [h[c].eqNullSafe(sizes["_z_" + c]) for c in strata]).select(
        "invoice_id", *strata, "stratum_size", "_want"
    )
    drawn = sample_exact(sized, strata, hashed_uniform(seed, "invoice_id"), F.col("_want"))
    return drawn.select("invoice_id", "distribution_id", "year", "month", "stratum_size")


def visit_duration_stats(src: SourceTables, win: DateWindow, accuracy: int = 10_000) -> DataFrame:
    h = src.invoice_headers.where(
        win.contains("delivery_date") & F.col("order_booker_id").isNotNull()
    ).withColumn("minutes", visit_minutes()).where(F.col("minutes").isNotNull())
    out = h.groupBy("order_booker_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "order_booker_id",
        "visits",
        F.col("_q")[0].alias("median_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
    )


def sold_batches(src: SourceTables, win: DateWindow) -> DataFrame:
    """Sale batches whose line and header exist, with the header's delivery date in the window."""
    h = src.invoice_headers.where(win.contains("delivery_date")).select(
        "invoice_id", "delivery_date", "customer_id", "distribution_id"
    )
    lines = src.invoice_lines.select("line_id", "invoice_id").join(h, "invoice_id")
    return src.invoice_batches.join(lines, "line_id")


def fill_rate_by_sku(src: SourceTables, win: DateWindow) -> DataFrame:
    b = sold_batches(src, win).withColumns(_ym())
    po, pd = F.col("pieces_ordered"), F.col("pieces_delivered")
    out = b.groupBy("product_id", "year", "month").agg(
        F.coalesce(F.sum(po), F.lit(0)).cast("bigint").alias("ordered"),
        F.coalesce(F.sum(pd), F.lit(0)).cast("bigint").alias("delivered"),
        F.count(F.when(pd < po, F.lit(1))).alias("short_batches"),
    )
    return out.select(
        "product_id",
        "year",
        "month",
        "ordered",
        "delivered",
        F.when(F.col("ordered") != 0, F.col("delivered") / F.col("ordered")).cast("double").alias("fill_rate"),
        "short_batches",
    )


def price_variance_by_sku(src: SourceTables, win: DateWindow) -> DataFrame:
    """The prevailing case price (most rows, higher on a tie), its range and off-list rows."""
    b = sold_batches(src, win).where(
        F.col("product_id").isNotNull() & F.col("invoice_price_case").isNotNull()
    ).withColumns(_ym())
    keys = ["product_id", "year", "month"]
    per_price = b.groupBy(*keys, "invoice_price_case").agg(F.count(F.lit(1)).alias("n"))
    out = per_price.groupBy(*keys).agg(
        F.max(F.struct("n", "invoice_price_case"))["invoice_price_case"].alias("list_price"),
        F.min("invoice_price_case").alias("min_price"),
        F.max("invoice_price_case").alias("max_price"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.sum("n").alias("row_count"),
        F.max(F.struct("n", "invoice_price_case"))["n"].alias("_list_rows"),
    )
    return out.select(
        *keys,
        "list_price",
        "min_price",
        "max_price",
        "distinct_prices",
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("row_count") - F.col("_list_rows")).cast("bigint").alias("off_list_rows"),
    )


def invoice_summary(src: SourceTables) -> DataFrame:
    """Per sale invoice: lines, batches, pieces and whether line net agrees with batch net."""
    per_line = src.invoice_batches.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("pieces_delivered").alias("pieces"),
        F.sum("net_amount").alias("batch_net"),
    )
    lines = src.invoice_lines.select("line_id", "invoice_id", "net_amount").join(per_line, "line_id", "left")
    per_invoice = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("batches"), F.lit(0)).cast("bigint").alias("batch_count"),
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("bigint").alias("pieces_delivered"),
        F.sum("net_amount").cast(MONEY_SUM).alias("line_net"),
        F.sum("batch_net").cast(MONEY_SUM).alias("batch_net"),
    )
    h = src.invoice_headers.select("invoice_id", "invoice_code", "delivery_date")
    out = h.join(per_invoice, "invoice_id", "left")
    zero = F.lit(0)
    return out.select(
        "invoice_id",
        "invoice_code",
        "delivery_date",
        F.coalesce("line_count", zero).cast("bigint").alias("line_count"),
        F.coalesce("batch_count", zero).cast("bigint").alias("batch_count"),
        F.coalesce("pieces_delivered", zero).cast("bigint").alias("pieces_delivered"),
        "line_net",
        "batch_net",
        (F.coalesce("line_net", zero) != F.coalesce("batch_net", zero)).alias("net_mismatch"),
    )


def age_bucket(age: Column) -> Column:
    return (
        F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    )


def pending_settlement_aging(src: SourceTables, as_of: date) -> DataFrame:
    h = src.invoice_headers.where(is_word("status", "Pending") & (F.col("invoice_date") < F.lit(as_of)))
    h = h.withColumn("age_bucket", age_bucket(F.datediff(F.lit(as_of), F.col("invoice_date"))))
    h = h.join(line_totals(src), "invoice_id", "left")
    return h.groupBy("distribution_id", "age_bucket").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.coalesce(F.sum("line_net"), F.lit(0)).cast(MONEY_SUM).alias("net_amount"),
    )


def late_arrivals(src: SourceTables) -> DataFrame:
    """Invoices uploaded after the last daily refresh that covers their delivery date."""
    h = src.invoice_headers.where(F.col("delivery_date").isNotNull())
    last_run = F.add_months(F.trunc("delivery_date", "month"), 1)
    late = F.col("synced_at").isNull() | (F.to_date("synced_at") > last_run)
    h = h.withColumn("late", late).join(line_totals(src), "invoice_id", "left").withColumns(_ym())
    return h.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_invoices"),
        F.count(F.when(F.col("late") & is_settled(), F.lit(1))).alias("settled_late_invoices"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("line_net"))), F.lit(0)).cast(MONEY_SUM).alias("late_net_amount"),
    )


def discount_outliers(src: SourceTables, win: DateWindow, sigmas: float = 3.0) -> DataFrame:
    """Sale invoices whose promotion discount rate is far from their distributor's monthly mean."""
    h = src.invoice_headers.where(win.contains("delivery_date")).select(
        "invoice_id", "distribution_id", *[v.alias(k) for k, v in _ym().items()]
    )
    tagged = tagged_applications(src).where(F.col("doc_type") == "sale")
    lb = line_discount_buckets(tagged).select("line_id", F.col("total_discount").alias("line_discount"))
    bb = batch_discount_buckets(tagged).select("batch_id", F.col("total_discount").alias("batch_discount"))
    lines = src.invoice_lines.select("line_id", "invoice_id").join(lb, "line_id", "left")
    line_disc = lines.groupBy("invoice_id").agg(F.sum("line_discount").alias("ld"))
    b = src.invoice_batches.select("batch_id", "line_id", "value_without_tax").join(bb, "batch_id", "left")
    b = b.join(src.invoice_lines.select("line_id", "invoice_id"), "line_id")
    batch_part = b.groupBy("invoice_id").agg(
        F.sum("value_without_tax").alias("value"), F.sum("batch_discount").alias("bd")
    )
    inv = h.join(batch_part, "invoice_id").join(line_disc, "invoice_id", "left")
    inv = inv.where(F.col("value") > 0).withColumn(
        "rate",
        (F.coalesce("ld", F.lit(0)) + F.coalesce("bd", F.lit(0))).cast("double") / F.col("value").cast("double"),
    )
    keys = ["distribution_id", "year", "month"]
    stats = inv.groupBy(*keys).agg(
        F.avg("rate").alias("mean_rate"), F.stddev_pop("rate").alias("std_rate")
    )
    stats = stats.select(*[F.col(c).alias("_s_" + c) for c in keys], "mean_rate", "std_rate")
    j = inv.join(stats, [inv[c].eqNullSafe(stats["_s_" + c]) for c in keys]).select(
        "invoice_id", *keys, "rate", "mean_rate", "std_rate"
    )
    out = j.where(
        (F.col("std_rate") > 0) & (F.abs(F.col("rate") - F.col("mean_rate")) > sigmas * F.col("std_rate"))
    )
    return out.withColumn("z", (F.col("rate") - F.col("mean_rate")) / F.col("std_rate"))


def promotion_effectiveness(src: SourceTables, win: DateWindow) -> DataFrame:
    """Applications, discount, free units, reach and promoted line value per promotion and month."""
    apps = src.promo_applications.where(F.col("doc_type") == "sale")
    measures = ["promotion_id", "total_discount", "free_sku_quantity"]
    of_lines = apps.where(F.col("line_id").isNotNull()).select("line_id", *measures)
    of_batches = apps.where(F.col("line_id").isNull()).select("batch_id", *measures)
    of_batches = of_batches.join(src.invoice_batches.select("batch_id", "line_id"), "batch_id").select("line_id", *measures)
    per_line = of_lines.union(of_batches).groupBy("line_id", "promotion_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("total_discount").alias("discount"),
        F.sum("free_sku_quantity").alias("free"),
    )
    h = src.invoice_headers.where(win.contains("delivery_date")).select(
        "invoice_id", "customer_id", *[v.alias(k) for k, v in _ym().items()]
    )
    lines = src.invoice_lines.select("line_id", "invoice_id", "net_amount").join(h, "invoice_id")
    return per_line.join(lines, "line_id").groupBy("promotion_id", "year", "month").agg(
        F.sum("applications").alias("applications"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast(MONEY_SUM).alias("total_discount"),
        F.coalesce(F.sum("free"), F.lit(0)).cast(MONEY_SUM).alias("free_units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("outlets"),
        F.sum("net_amount").cast(MONEY_SUM).alias("promoted_net"),
    )


def return_matching_audit(src: SourceTables) -> DataFrame:
    """Pieces returned per product against pieces sold on the named sale."""
    sales = src.invoice_headers.select(F.col("invoice_id").alias("sale_invoice_id"))
    r = src.return_headers.select("invoice_id", "sale_invoice_id").join(sales, "sale_invoice_id", "left_semi")
    rl = src.return_lines.where(F.col("product_id").isNotNull()).select("invoice_id", "product_id", "pieces_delivered")
    returned = rl.join(r, "invoice_id").groupBy("invoice_id", "product_id", "sale_invoice_id").agg(
        F.coalesce(F.sum("pieces_delivered"), F.lit(0)).cast("bigint").alias("returned_pieces")
    )
    sold = (
        src.invoice_batches.select("line_id", "product_id", "pieces_delivered")
        .join(src.invoice_lines.select("line_id", F.col("invoice_id").alias("sale_invoice_id")), "line_id")
        .groupBy("sale_invoice_id", "product_id")
        .agg(F.sum("pieces_delivered").alias("_sold"))
    )
    out = returned.join(sold, ["sale_invoice_id", "product_id"], "left")
    return out.select(
        "invoice_id",
        "product_id",
        "sale_invoice_id",
        "returned_pieces",
        F.coalesce("_sold", F.lit(0)).cast("bigint").alias("sold_pieces"),
        (F.col("returned_pieces") > F.coalesce("_sold", F.lit(0))).alias("over_returned"),
    )


def dangling_return_links(src: SourceTables) -> DataFrame:
    """Returns naming a sale invoice that does not exist, with their returned value."""
    sales = src.invoice_headers.select(F.col("invoice_id").alias("sale_invoice_id"))
    r = src.return_headers.where(F.col("sale_invoice_id").isNotNull()).join(sales, "sale_invoice_id", "left_anti")
    lines = src.return_lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amount").cast(MONEY_SUM).alias("net_amount")
    )
    out = r.select("invoice_id", "invoice_code", "sale_invoice_id", "invoice_date").join(lines, "invoice_id", "left")
    return out.select(
        "invoice_id",
        "invoice_code",
        "sale_invoice_id",
        "invoice_date",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "net_amount",
    )


def _run(core, spark: SparkSession, location: str, win_start, win_end, **kw) -> DataFrame:
    src = SourceTables(spark, location)
    return core(src, src.window(win_start, win_end), **kw)


def _as_of(src: SourceTables, as_of: date | None) -> date:
    """The given date, or the day after the newest business date."""
    return as_of or src.business_dates().end + timedelta(days=1)


def run_order_booker_productivity(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(order_booker_productivity, spark, location, win_start, win_end)


def run_approx_invoice_quantiles(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(approx_invoice_quantiles, spark, location, win_start, win_end)


def run_invoice_audit_sample(
    spark, location, win_start: date | None = None, win_end: date | None = None, fraction: float = 0.02, seed: int = 7
):
    return _run(invoice_audit_sample, spark, location, win_start, win_end, fraction=fraction, seed=seed)


def run_visit_duration_stats(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(visit_duration_stats, spark, location, win_start, win_end)


def run_fill_rate_by_sku(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(fill_rate_by_sku, spark, location, win_start, win_end)


def run_price_variance_by_sku(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(price_variance_by_sku, spark, location, win_start, win_end)


def run_discount_outliers(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(discount_outliers, spark, location, win_start, win_end)


def run_promotion_effectiveness(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(promotion_effectiveness, spark, location, win_start, win_end)


def run_invoice_summary(spark: SparkSession, location: str) -> DataFrame:
    return invoice_summary(SourceTables(spark, location))


def run_pending_settlement_aging(spark: SparkSession, location: str, as_of: date | None = None) -> DataFrame:
    src = SourceTables(spark, location)
    return pending_settlement_aging(src, _as_of(src, as_of))


def run_late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    return late_arrivals(SourceTables(spark, location))


def run_return_matching_audit(spark: SparkSession, location: str) -> DataFrame:
    return return_matching_audit(SourceTables(spark, location))


def run_dangling_return_links(spark: SparkSession, location: str) -> DataFrame:
    return dangling_return_links(SourceTables(spark, location))
