"""Mart reports and reconciliations: cube data, report tables and load checks.

The cube rows are computed from staging with grouping sets. Every subtotal's distinct
counts are exact: an invoice or customer is marked once for each group that it falls
into, and the marks are summed like any amount. Report tables roll up
the stored facts only through additive measures. The reconciliations explain where
discount and rows go between staging and the facts.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.columns import CATEGORY_COLUMNS, MONEY_SUM, z
from salesmart.functions.periods import DateWindow, default_loaded_at
from salesmart.operators.discounts import (
    category_of,
    line_discount_buckets,
    line_piece_totals,
    tagged_applications,
)
from salesmart.operators.facts import (
    GRAINS,
    SEGMENT,
    aggregate_grain,
    enrich,
    mark_kept,
    row_cases,
    row_kg,
    row_loose_pieces,
    row_tons,
)
from salesmart.operators.staging import (
    build_staging,
    is_reportable,
    reportable_rows,
    staged_sale_rows,
)
from salesmart.session import stored
from salesmart.sources.tables import SourceTables

# Cube hierarchies: the columns that label each level, from the top.
HIERARCHIES: dict[str, tuple[str, ...]] = {
    "region": ("level1_name", "level2_name", "level3_name", "level4_name"),
    "channel": ("channel_name", "sub_channel"),
    "product": ("category", "brand", "segment"),
}


def _opened_depth(cols: tuple[str, ...]) -> Column:
    """The depth from which on a row is the first of its member in the groups of a hierarchy; NULL if it is in none.

    0 is the whole month. A member's rows are compared in the order of their labels, so each
    group of any depth is opened by exactly one of them.
    """
    ordered = W.partitionBy("year", "month", "kind", "member").orderBy(*cols)
    opened = F.when(F.col("member").isNull(), F.lit(None)).when(F.row_number().over(ordered) == 1, 0)
    for depth, c in enumerate(cols, 1):
        opened = opened.when(~F.lag(c).over(ordered).eqNullSafe(F.col(c)), depth)
    return opened


def hierarchy_rollup(src: SourceTables, win: DateWindow) -> DataFrame:
    """Monthly measures at every level of the region, channel and product hierarchies."""
    rows = enrich(reportable_rows(build_staging(src, win)), src, SEGMENT)
    rows = rows.withColumns({"year": F.year("delivery_date"), "month": F.month("delivery_date")})
    levels = [c for cols in HIERARCHIES.values() for c in cols]
    sets: list[list[str]] = [["year", "month"]]
    meaning: list[tuple[str, int, tuple[str, ...]]] = [("all", 0, ())]
    for name, cols in HIERARCHIES.items():
        for depth in range(1, len(cols) + 1):
            sets.append(["year", "month", *cols[:depth]])
            meaning.append((name, depth, cols[:depth]))
    # Each row stands under its invoice and under its customer; amounts are taken from the former.
    amounts = {
        "net": F.col("net_amount"),
        "cases": row_cases(),
        "kg": row_kg(),
        "discount": z("total_bill_discount") + z("other_discount"),
    }
    rows = rows.select(
        "year", "month", *levels, *[c.alias(name) for name, c in amounts.items()],
        F.col("invoice_code").alias("invoice"), F.col("customer_id").cast("string").alias("customer"),
    )
    members = rows.unpivot(["year", "month", *levels, *amounts], ["invoice", "customer"], "kind", "member")
    members = members.groupBy("year", "month", *levels, "kind", "member").agg(
        *[F.sum(F.when(F.col("kind") == "invoice", F.col(name))).alias(name) for name in amounts]
    )
    for name, cols in HIERARCHIES.items():
        members = members.withColumn(f"opened_{name}", _opened_depth(cols))

    def members_of(kind: str, name: str, depth: int) -> Column:
        opened = F.col("opened_region" if name == "all" else f"opened_{name}")
        return F.count_if((F.col("kind") == kind) & (opened <= depth)).alias(f"{kind}_{name}_{depth}")

    grouped = members.groupingSets(sets, "year", "month", *levels).agg(
        F.sum("net").cast(MONEY_SUM).alias("total_net_amount"),
        F.sum("cases").cast("bigint").alias("cases"),
        F.sum("kg").cast("decimal(29,6)").alias("total_kg"),
        F.sum("discount").cast(MONEY_SUM).alias("total_discount"),
        *[members_of(kind, name, depth) for kind in ("invoice", "customer") for name, depth, _ in meaning],
        F.grouping_id("year", "month", *levels).alias("_gid"),
    )
    all_cols = ["year", "month", *levels]

    def gid_of(grouped_cols: tuple[str, ...]) -> int:
        present = {"year", "month", *grouped_cols}
        bits = 0
        for c in all_cols:
            bits = (bits << 1) | (0 if c in present else 1)
        return bits

    hierarchy = depth = None
    counts: dict[str, Column] = {}
    labels: list[Column | None] = [None, None, None, None]
    for name, d, cols in meaning:
        cond = F.col("_gid") == gid_of(cols)
        hierarchy = F.when(cond, F.lit(name)) if hierarchy is None else hierarchy.when(cond, F.lit(name))
        depth = F.when(cond, F.lit(d)) if depth is None else depth.when(cond, F.lit(d))
        for kind in ("invoice", "customer"):
            count = F.col(f"{kind}_{name}_{d}")
            counts[kind] = counts[kind].when(cond, count) if kind in counts else F.when(cond, count)
        for i, c in enumerate(cols):
            labels[i] = F.when(cond, F.col(c)) if labels[i] is None else labels[i].when(cond, F.col(c))
    return grouped.select(
        "year",
        "month",
        hierarchy.alias("hierarchy"),
        depth.cast("int").alias("depth"),
        *[(lab if lab is not None else F.lit(None)).cast("string").alias(f"label{i + 1}") for i, lab in enumerate(labels)],
        "total_net_amount",
        "cases",
        "total_kg",
        "total_discount",
        *[count.alias(f"{kind}_count") for kind, count in counts.items()],
    )


def distributor_performance(overall: DataFrame) -> DataFrame:
    """Net sales, volume, tons, tax and discount per distributor and month, from fact_overall."""
    return overall.groupBy("distribution_id", "distribution_name", "year", "month").agg(
        F.sum("total_net_amount").cast(MONEY_SUM).alias("total_net_amount"),
        F.sum("cases").cast("bigint").alias("cases"),
        F.sum("loose_pieces").cast("bigint").alias("loose_pieces"),
        F.sum("total_tons").cast("decimal(28,9)").alias("total_tons"),
        F.sum("tax_amount").cast(MONEY_SUM).alias("tax_amount"),
        F.sum("total_discount").cast(MONEY_SUM).alias("total_discount"),
    )


def discount_leakage(sku: DataFrame) -> DataFrame:
    """Discount by category, the uncategorised remainder and the discount rate, from fact_sku."""
    keys = ["product_type", "category", "brand", "segment", "variant", "year", "month"]
    out = sku.groupBy(*keys).agg(
        F.sum("total_net_amount").cast(MONEY_SUM).alias("total_net_amount"),
        F.sum("total_discount").cast(MONEY_SUM).alias("total_discount"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in CATEGORY_COLUMNS],
    )
    categorised = sum((z(c) for c in CATEGORY_COLUMNS[1:]), z(CATEGORY_COLUMNS[0]))
    denominator = F.col("total_net_amount") + F.col("total_discount")
    return out.withColumns(
        {
            "uncategorised": (F.col("total_discount") - categorised).cast(MONEY_SUM),
            "leakage_ratio": F.when(
                denominator != 0, F.col("total_discount").cast("double") / denominator.cast("double")
            ),
        }
    )


def staging_control_totals(src: SourceTables, win: DateWindow) -> DataFrame:
    """Rows, pieces, net, discount and invoices per delivery date and transaction type."""
    return build_staging(src, win).groupBy("delivery_date", "txn_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("pieces_delivered").cast("bigint").alias("pieces_delivered"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
        F.sum(z("total_bill_discount") + z("other_discount")).cast(MONEY_SUM).alias("total_discount"),
        F.count_distinct("invoice_code").alias("invoice_count"),
    )


def category_reconciliation(src: SourceTables, win: DateWindow) -> DataFrame:
    """Staged total discount against the nine categories, per month and transaction type."""
    rows = build_staging(src, win).withColumns(
        {"year": F.year("delivery_date"), "month": F.month("delivery_date")}
    )
    categorised = sum((z(c) for c in CATEGORY_COLUMNS[1:]), z(CATEGORY_COLUMNS[0]))
    out = rows.groupBy("year", "month", "txn_type").agg(
        F.sum(z("total_bill_discount") + z("other_discount")).cast(MONEY_SUM).alias("total_discount"),
        F.sum(categorised).cast(MONEY_SUM).alias("categorised"),
    )
    return out.withColumn("uncategorised", (F.col("total_discount") - F.col("categorised")).cast(MONEY_SUM))


def unknown_dimension_drops(src: SourceTables, win: DateWindow) -> DataFrame:
    """Reportable rows and net amount each fact loses to missing or NULL dimension keys."""
    columns = ("delivery_date", "net_amount", "distribution_id", "customer_id", "order_booker_id", "product_id")
    rows = stored(reportable_rows(build_staging(src, win)).select(*columns), "reportable-rows")
    out = None
    for name, grain in GRAINS.items():
        dropped = mark_kept(rows, src, grain).where(~F.col("kept"))
        one = dropped.groupBy(F.year("delivery_date").alias("year"), F.month("delivery_date").alias("month")).agg(
            F.count(F.lit(1)).alias("dropped_rows"),
            F.sum(z("net_amount")).cast(MONEY_SUM).alias("dropped_net_amount"),
        ).select(F.lit(name).alias("fact_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def discount_allocation_check(src: SourceTables, win: DateWindow) -> DataFrame:
    """Per staged sale line with a line discount: what proration gave its batches."""
    staged = staged_sale_rows(src, win)
    allocated = staged.groupBy("line_id").agg(F.sum("total_bill_discount").cast(MONEY_SUM).alias("allocated"))
    tagged = tagged_applications(src).where(F.col("doc_type") == "sale")
    lb = line_discount_buckets(tagged).select("line_id", F.col("total_discount").alias("line_discount"))
    out = allocated.join(lb, "line_id").where(F.col("line_discount") != 0)
    return out.select(
        "line_id",
        "line_discount",
        "allocated",
        (F.col("line_discount") - F.col("allocated")).cast(MONEY_SUM).alias("unallocated"),
    )


def discount_loss_report(src: SourceTables, win: DateWindow) -> DataFrame:
    """Sale discount that never reaches the facts' categories, per month and cause."""
    staged = staged_sale_rows(src, win).withColumns(
        {"year": F.year("delivery_date"), "month": F.month("delivery_date")}
    )
    line_month = staged.select("line_id", "year", "month").dropDuplicates(["line_id"])
    batch_month = staged.select("batch_id", "year", "month")
    apps = src.promo_applications.where(F.col("doc_type") == "sale")
    tags = src.dimension("promotions").where(F.col("tag_name").isNotNull()).select(
        "promotion_id", F.lit(True).alias("_tagged"), "tag_name"
    )
    apps = apps.join(tags, "promotion_id", "left")
    apps = apps.withColumn("_cat", category_of())
    on_lines = apps.where(F.col("line_id").isNotNull()).join(line_month, "line_id")
    on_batches = apps.where(F.col("batch_id").isNotNull()).join(batch_month, "batch_id")
    scoped = on_lines.unionByName(on_batches)
    untagged = scoped.where(F.col("_tagged").isNull()).groupBy("year", "month").agg(
        F.sum(z("total_discount")).alias("amount")
    ).withColumn("cause", F.lit("untagged"))
    other_tag = scoped.where(F.col("_tagged") & F.col("_cat").isNull()).groupBy("year", "month").agg(
        F.sum(z("total_discount")).alias("amount")
    ).withColumn("cause", F.lit("other_tag"))
    totals = line_piece_totals(src).where(F.col("doc_type") == "sale").select("line_id", F.lit(True).alias("_has_total"))
    tagged = tagged_applications(src).where(F.col("doc_type") == "sale")
    lb = line_discount_buckets(tagged).select("line_id", "total_discount")
    zero_lines = line_month.join(totals, "line_id", "left").where(F.col("_has_total").isNull())
    zero_pieces = zero_lines.join(lb, "line_id").groupBy("year", "month").agg(
        F.sum("total_discount").alias("amount")
    ).withColumn("cause", F.lit("zero_pieces"))
    not_reportable = staged.where(~is_reportable()).groupBy("year", "month").agg(
        F.sum(z("total_bill_discount") + z("other_discount")).alias("amount")
    ).withColumn("cause", F.lit("not_reportable"))
    out = untagged.unionByName(zero_pieces).unionByName(other_tag).unionByName(not_reportable)
    return out.where(F.col("amount") != 0).select(
        "year", "month", "cause", F.col("amount").cast(MONEY_SUM).alias("amount")
    )


RECONCILED_MEASURES = (
    "total_net_amount",
    "total_kg",
    "total_tons",
    "cases",
    "loose_pieces",
    "total_discount",
    "tax_amount",
)


# Staging columns that the facts join, group or measure.
FACT_INPUTS = (
    "delivery_date", "distribution_id", "customer_id", "order_booker_id", "product_id", "invoice_code",
    "pieces_delivered", "net_amount", "gst_value", "mrp_value", "total_bill_discount", "other_discount",
    "total_value_with_tax", "total_tax", "further_tax_value", "advance_tax_value", *CATEGORY_COLUMNS,
)


def _measure_stack(df: DataFrame, source: str) -> DataFrame:
    """One row per (year, month, measure) with the measure's total in column ``source``.

    All measures are summed in one aggregate and then unpivoted, so each source is
    scanned and shuffled once.
    """
    totals = df.groupBy("year", "month").agg(
        *[F.sum(m).cast("decimal(38,9)").alias(m) for m in RECONCILED_MEASURES]
    )
    return totals.unpivot(["year", "month"], list(RECONCILED_MEASURES), "measure", source)


def cross_grain_reconciliation(src: SourceTables, win: DateWindow, loaded_at: datetime) -> DataFrame:
    """Additive totals of the four facts and of reportable staging, per month of the window and measure; 0 if none.

    The staging rows are stored once, so that the plan doesn't hold all of staging five times.
    """
    rows = stored(reportable_rows(build_staging(src, win)).select(*FACT_INPUTS), "reportable-rows")
    # Three facts group by order booker, distributor and month among others. One shuffle of the
    # narrow staging rows by these serves them all; else each would shuffle its groups with all titles.
    booked = rows.repartition("order_booker_id", "distribution_id", F.year("delivery_date"), F.month("delivery_date"))
    facts = {
        "overall": "fact_overall",
        "brand": "fact_brand",
        "sku": "fact_sku",
        "segment": "fact_segment",
    }
    stacks = {}
    for short, name in facts.items():
        grain = GRAINS[name]
        enriched = enrich(booked if grain.with_order_booker else rows, src, grain)
        stacks[short] = _measure_stack(aggregate_grain(enriched, grain, loaded_at), short)
    products = src.dimension("products").select("product_id", "units_per_carton", "unit_weight", "tonnage_factor")
    base = rows.join(products, "product_id", "left").withColumns(
        {"year": F.year("delivery_date"), "month": F.month("delivery_date")}
    )
    staged = base.groupBy("year", "month").agg(
        F.sum("net_amount").alias("total_net_amount"),
        F.sum(row_kg()).alias("total_kg"),
        F.sum(row_tons()).alias("total_tons"),
        F.sum(row_cases()).alias("cases"),
        F.sum(row_loose_pieces()).alias("loose_pieces"),
        F.sum(z("total_bill_discount") + z("other_discount")).alias("total_discount"),
        F.sum(z("gst_value") + z("mrp_value")).alias("tax_amount"),
    )
    stacks["staging"] = _measure_stack(staged, "staging")
    measures = [(y, m, measure) for y, m in win.months() for measure in RECONCILED_MEASURES]
    out = src.spark.createDataFrame(measures, "year int, month int, measure string")
    for stack in stacks.values():
        out = out.join(stack, ["year", "month", "measure"], "left")
    zero = F.lit(0).cast("decimal(38,9)")
    return out.select(
        "year",
        "month",
        "measure",
        *[F.coalesce(F.col(s), zero).alias(s) for s in facts],
        F.coalesce(F.col("staging"), zero).alias("staging"),
    )


def _run(core, spark: SparkSession, location: str, win_start, win_end, **kw) -> DataFrame:
    src = SourceTables(spark, location)
    return core(src, src.window(win_start, win_end), **kw)


def run_hierarchy_rollup(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(hierarchy_rollup, spark, location, win_start, win_end)


def run_distributor_performance(
    spark, location, win_start: date | None = None, win_end: date | None = None, loaded_at: datetime | None = None
):
    src = SourceTables(spark, location)
    win = src.window(win_start, win_end)
    grain = GRAINS["fact_overall"]
    fact = aggregate_grain(enrich(reportable_rows(build_staging(src, win)), src, grain), grain, loaded_at or default_loaded_at(win))
    return distributor_performance(fact)


def run_discount_leakage(
    spark, location, win_start: date | None = None, win_end: date | None = None, loaded_at: datetime | None = None
):
    src = SourceTables(spark, location)
    win = src.window(win_start, win_end)
    grain = GRAINS["fact_sku"]
    fact = aggregate_grain(enrich(reportable_rows(build_staging(src, win)), src, grain), grain, loaded_at or default_loaded_at(win))
    return discount_leakage(fact)


def run_staging_control_totals(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(staging_control_totals, spark, location, win_start, win_end)


def run_category_reconciliation(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(category_reconciliation, spark, location, win_start, win_end)


def run_unknown_dimension_drops(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(unknown_dimension_drops, spark, location, win_start, win_end)


def run_discount_allocation_check(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(discount_allocation_check, spark, location, win_start, win_end)


def run_discount_loss_report(spark, location, win_start: date | None = None, win_end: date | None = None):
    return _run(discount_loss_report, spark, location, win_start, win_end)


def run_cross_grain_reconciliation(
    spark, location, win_start: date | None = None, win_end: date | None = None, loaded_at: datetime | None = None
):
    src = SourceTables(spark, location)
    win = src.window(win_start, win_end)
    return cross_grain_reconciliation(src, win, loaded_at or default_loaded_at(win))
