"""The signed staging table.

Three branches share one schema and are stacked without de-duplication:

* sold batches of lines above the noise threshold, delivered in the window;
* batches of returns that name a sale, negated, on the return's own date;
* lines of returns that name no sale, negated, with the trade offer moved to
  ``discount_reversal``.

Sales and matched returns run through the same code: header ⋈ line ⋈ batch with the
line's promotion buckets and piece total and the batch's own buckets. All of these meet
in the partitions of their line, so the wide batch rows are shuffled once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.columns import (
    CATEGORY_COLUMNS,
    MONEY,
    MONEY_SUM,
    above_noise,
    conform,
    is_settled,
    prorated_sql,
    typed_null,
    z,
    z_sql,
    zero,
)
from salesmart.functions.periods import DateSet, DateWindow
from salesmart.operators.discounts import bucket_measures, tagged_applications
from salesmart.sources.schemas import ITEM_COLUMNS, STAGING_SCHEMA
from salesmart.sources.tables import SourceTables

_VISIT_FIELDS = {
    "order_start_time": "timestamp_ntz",
    "order_complete_time": "timestamp_ntz",
    "synchronized": "boolean",
    "latitude": "double",
    "longitude": "double",
}
_HEADER_IDS = (
    "distribution_id",
    "customer_id",
    "invoice_date",
    "order_booker_id",
    "salesman_id",
    "van_id",
    "route_name",
    "invoice_code",
)

# Columns whose sign a return flips; amounts per row, not rates, prices or fmr_amount.
NEGATED_ITEM_COLUMNS: tuple[str, ...] = (
    "pieces_ordered",
    "pieces_delivered",
    "gst_value",
    "advance_tax_value",
    "further_tax_value",
    "mrp_value",
    "confectionary_tax_value",
    "value_without_tax",
    "total_tax",
    "total_value_with_tax",
    "net_amount",
)
NEGATED_BATCH_COLUMNS: tuple[str, ...] = NEGATED_ITEM_COLUMNS + (
    "trade_offer_amount",
    "trade_offer_percentage_value",
    "discount_value",
    "total_bill_discount",
    "other_discount",
    "free_sku_quantity",
) + CATEGORY_COLUMNS


def _sale_headers(src: SourceTables, win: DateWindow | DateSet) -> DataFrame:
    h = src.invoice_headers.where(win.contains("delivery_date"))
    return h.select("invoice_id", *_HEADER_IDS, "delivery_date", "status", *_VISIT_FIELDS)


def _return_headers(headers: DataFrame) -> DataFrame:
    """Return headers in the staging header shape: on their own date, settled, no visit."""
    return headers.select(
        "invoice_id",
        *_HEADER_IDS,
        F.col("invoice_date").alias("delivery_date"),
        F.lit("Settled").alias("status"),
        *[typed_null(t).alias(c) for c, t in _VISIT_FIELDS.items()],
    )


def _negate(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Flips the sign of ``columns`` in one projection, keeping column order."""
    flip = set(columns)
    return df.selectExpr(*[f"-`{c}` AS `{c}`" if c in flip else f"`{c}`" for c in df.columns])


class PromotionBuckets(NamedTuple):
    """Promotion buckets: per line with one column set per document type, and per document type, line and batch."""

    lines: DataFrame
    batches: DataFrame


BUCKET_MEASURES = ("total_discount", "free_sku_quantity") + CATEGORY_COLUMNS


def _wide_buckets(tagged: DataFrame, key: str) -> DataFrame:
    """Per ``key``: each bucket measure once for sales and once for returns.

    Keying on the id alone (not on document type and id) leaves the result hash
    partitioned exactly as the staging join on that id needs it, so both branches
    reuse one shuffle.
    """
    measures = []
    for doc in ("sale", "return"):
        when = f"doc_type = '{doc}'"
        measures += [
            f"sum(CASE WHEN {when} THEN coalesce(total_discount, 0) END) AS `{doc}_total_discount`",
            f"sum(CASE WHEN {when} THEN coalesce(free_sku_quantity, 0) END) AS `{doc}_free_sku_quantity`",
        ]
        measures += [
            f"sum(CASE WHEN {when} THEN CASE WHEN category = '{c}' THEN coalesce(total_discount, 0) ELSE 0 END END) "
            f"AS `{doc}_{c}`"
            for c in CATEGORY_COLUMNS
        ]
    return tagged.groupBy(key).agg(*[F.expr(m) for m in measures])


def promotion_buckets(src: SourceTables, win: DateWindow | DateSet) -> PromotionBuckets:
    """Buckets of the window's lines and batches, aggregated once for sales and returns alike.

    Applications are cut to the window's documents before they are summed, so a load of
    one month never aggregates the promotions of all others.
    """
    sales = src.invoice_headers.where(win.contains("delivery_date")).select("invoice_id")
    returns = src.return_headers.where(win.contains("invoice_date")).select("invoice_id")
    sale_lines = src.invoice_lines.where(above_noise("net_amount")).select("line_id", "invoice_id")
    sale_lines = sale_lines.join(sales, "invoice_id", "left_semi").select("line_id")
    return_lines = src.return_lines.select("line_id", "invoice_id").join(returns, "invoice_id", "left_semi").select("line_id")
    sold = src.invoice_batches.select("line_id", "batch_id").join(sale_lines, "line_id", "left_semi")
    returned = src.return_batches.select("line_id", "batch_id").join(return_lines, "line_id", "left_semi")
    tagged = tagged_applications(src)
    of_lines = tagged.join(sale_lines.union(return_lines), "line_id", "left_semi")
    # Distinct, so that a batch stored twice doesn't count its promotions twice.
    places = sold.distinct().withColumn("doc_type", F.lit("sale")).unionByName(
        returned.distinct().withColumn("doc_type", F.lit("return"))
    )
    of_batches = tagged.drop("line_id").join(places, ["doc_type", "batch_id"])
    return PromotionBuckets(
        _wide_buckets(of_lines, "line_id"),
        of_batches.groupBy("doc_type", "line_id", "batch_id").agg(*bucket_measures()),
    )


def _with_batch_buckets(batches: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each batch with its promotion buckets in the struct ``bp``, partitioned by line; NULL if it has none.

    The few buckets are stacked on the batches and handed over within each batch. A join by
    batch would shuffle the wide rows once more than the joins by line, which need them too.
    """
    stacked = batches.withColumn("is_batch", F.lit(True)).unionByName(
        buckets.select("line_id", "batch_id", F.struct(*BUCKET_MEASURES).alias("bp")), allowMissingColumns=True
    )
    found = F.max("bp").over(W.partitionBy("line_id", "batch_id"))
    return stacked.repartition("line_id").withColumn("bp", found).where("is_batch").drop("is_batch")


def _stage_batches(
    headers: DataFrame,
    lines: DataFrame,
    batches: DataFrame,
    buckets: PromotionBuckets,
    doc_type: str,
) -> DataFrame:
    """Header ⋈ line ⋈ batch with categorised, prorated discounts (unsigned)."""
    line_cols = lines.select(
        "line_id",
        "invoice_id",
        z("trade_offer_percentage_value").cast(MONEY).alias("trade_offer_percentage_value"),
        z("discount_value").cast(MONEY).alias("discount_value"),
    )
    staged_lines = line_cols.join(headers, "invoice_id", "inner")
    promoted = buckets.batches.where(F.col("doc_type") == doc_type)
    rows = _with_batch_buckets(batches.select("batch_id", "line_id", *ITEM_COLUMNS), promoted)

    lp = buckets.lines.selectExpr(
        "line_id", *[f"CAST(`{doc_type}_{c}` AS {MONEY_SUM}) AS `lp_{c}`" for c in BUCKET_MEASURES]
    )
    rows = rows.join(staged_lines, "line_id", "inner").join(lp, "line_id", "left").withColumn(
        "line_pieces", F.sum("pieces_delivered").over(W.partitionBy("line_id"))
    )

    computed = {
        "trade_offer_amount": f"CAST({z_sql('trade_offer_amount')} AS {MONEY})",
        "total_bill_discount": prorated_sql(z_sql("lp_total_discount")),
        "other_discount": f"CAST({z_sql('bp.total_discount')} AS {MONEY})",
        "free_sku_quantity": f"CAST({z_sql('bp.free_sku_quantity')} + {prorated_sql(z_sql('lp_free_sku_quantity'))} AS {MONEY})",
        "txn_type": "'Sales'",
        "discount_reversal": f"CAST(0 AS {MONEY})",
    }
    for c in CATEGORY_COLUMNS:
        computed[c] = f"CAST({z_sql('bp.' + c)} + {prorated_sql(z_sql('lp_' + c))} AS {MONEY})"
    exprs = ["line_id", "batch_id"]
    for f in STAGING_SCHEMA.fields:
        text = computed.get(f.name, f"`{f.name}`")
        exprs.append(f"CAST({text} AS {f.dataType.simpleString()}) AS `{f.name}`")
    return rows.selectExpr(*exprs)


def staged_sale_rows(
    src: SourceTables, win: DateWindow | DateSet, buckets: PromotionBuckets | None = None
) -> DataFrame:
    """Sold batches as ``stage_sales`` stages them, keeping ``line_id`` and ``batch_id``."""
    lines = src.invoice_lines.where(above_noise("net_amount"))
    buckets = buckets or promotion_buckets(src, win)
    return _stage_batches(_sale_headers(src, win), lines, src.invoice_batches, buckets, "sale")


def stage_sales(src: SourceTables, win: DateWindow | DateSet, buckets: PromotionBuckets | None = None) -> DataFrame:
    """One row per sold batch of a line above the noise threshold, delivered in the window.

    Every status is kept; the facts filter settlement later.
    """
    return conform(staged_sale_rows(src, win, buckets), STAGING_SCHEMA)


def stage_matched_returns(
    src: SourceTables, win: DateWindow | DateSet, buckets: PromotionBuckets | None = None
) -> DataFrame:
    """Negated rows for batches of returns that name a sale, found or not, dated in the window."""
    headers = src.return_headers.where(
        F.col("sale_invoice_id").isNotNull() & win.contains("invoice_date")
    )
    buckets = buckets or promotion_buckets(src, win)
    rows = _stage_batches(_return_headers(headers), src.return_lines, src.return_batches, buckets, "return")
    rows = _negate(rows.drop("line_id", "batch_id"), NEGATED_BATCH_COLUMNS)
    return conform(rows.withColumn("txn_type", F.lit("Return")), STAGING_SCHEMA)


def stage_unmatched_returns(src: SourceTables, win: DateWindow | DateSet) -> DataFrame:
    """Negated rows, one per line of a return that names no sale; batches and promotions unused."""
    headers = src.return_headers.where(
        F.col("sale_invoice_id").isNull() & win.contains("invoice_date")
    )
    lines = src.return_lines.select(
        "line_id",
        "invoice_id",
        *ITEM_COLUMNS,
        z("trade_offer_percentage_value").cast(MONEY).alias("trade_offer_percentage_value"),
        z("discount_value").cast(MONEY).alias("discount_value"),
    )
    rows = lines.join(_return_headers(headers), "invoice_id", "inner")
    rows = rows.withColumns(
        {
            "discount_reversal": z("trade_offer_amount").cast(MONEY),
            "trade_offer_amount": zero(),
            "total_bill_discount": zero(),
            "other_discount": zero(),
            "free_sku_quantity": zero(),
            "txn_type": F.lit("Return"),
            **{c: zero() for c in CATEGORY_COLUMNS},
        }
    )
    rows = _negate(
        rows, NEGATED_ITEM_COLUMNS + ("trade_offer_percentage_value", "discount_value")
    )
    return conform(rows, STAGING_SCHEMA)


def build_staging(src: SourceTables, win: DateWindow | DateSet) -> DataFrame:
    """All three branches for the window, stacked with repeats kept, in the 55-column shape."""
    buckets = promotion_buckets(src, win)
    return (
        stage_sales(src, win, buckets)
        .unionByName(stage_matched_returns(src, win, buckets))
        .unionByName(stage_unmatched_returns(src, win))
    )


def is_reportable() -> Column:
    """Every return, and settled sales rows above the noise threshold (per batch row)."""
    txn = F.col("txn_type")
    sale_ok = (txn == "Sales") & above_noise("net_amount") & is_settled("status")
    return F.coalesce((txn == "Return") | sale_ok, F.lit(False))


def reportable_rows(staging: DataFrame) -> DataFrame:
    return staging.where(is_reportable())


def classify_returns(src: SourceTables) -> DataFrame:
    """Matched or unmatched by whether a return names a sale, and whether that sale exists."""
    sales = src.invoice_headers.select(F.col("invoice_id").alias("sale_invoice_id"), F.lit(True).alias("found"))
    r = src.return_headers.select("invoice_id", "sale_invoice_id")
    named = F.col("sale_invoice_id").isNotNull()
    return r.join(sales, "sale_invoice_id", "left").select(
        "invoice_id",
        F.when(named, F.lit("matched")).otherwise(F.lit("unmatched")).alias("return_kind"),
        F.when(named, F.coalesce(F.col("found"), F.lit(False))).alias("sale_found"),
    )
