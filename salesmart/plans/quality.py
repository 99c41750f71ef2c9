"""Source data quality: rule counts, a clean/quarantine split, and repeated batch rows.

Referential rules are left anti joins, so a NULL key never matches and is counted as
a violation in the same pass. Every rule reports a row, also with 0 violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import folded
from salesmart.session import fresh_folder
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.tables import SourceTables

KNOWN_STATUSES = ("settled", "pending", "cancelled")


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or matches no ``parent_key``."""
    keys = parent.select(F.col(parent_key).alias(key))
    return child.select(key).join(keys, key, "left_anti")


def _count(table: str, rule: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def validate_sources(src: SourceTables) -> DataFrame:
    """One row per (table, rule) with the number of rows breaking it, repeats counted."""
    products = src.dimension("products")
    distributions = src.dimension("distributions")
    bookers = src.dimension("order_bookers")
    outlets = src.dimension("outlets")
    checks = [
        _count("invoice_lines", "orphan_line", _orphans(src.invoice_lines, "invoice_id", src.invoice_headers, "invoice_id")),
        _count("invoice_batches", "orphan_batch", _orphans(src.invoice_batches, "line_id", src.invoice_lines, "line_id")),
        _count("return_lines", "orphan_line", _orphans(src.return_lines, "invoice_id", src.return_headers, "invoice_id")),
        _count("return_batches", "orphan_batch", _orphans(src.return_batches, "line_id", src.return_lines, "line_id")),
    ]
    for t in ("invoice_batches", "return_lines", "return_batches"):
        checks.append(_count(t, "unknown_product", _orphans(src.table(t), "product_id", products, "product_id")))
    for t in ("invoice_headers", "return_headers"):
        h = src.table(t)
        checks += [
            _count(t, "unknown_distributor", _orphans(h, "distribution_id", distributions, "distribution_id")),
            _count(t, "unknown_outlet", _orphans(h, "customer_id", outlets, "customer_id")),
            _count(
                t,
                "unknown_order_booker",
                _orphans(h.where(F.col("order_booker_id").isNotNull()), "order_booker_id", bookers, "order_booker_id"),
            ),
        ]
    status = folded("status")
    checks.append(
        _count(
            "invoice_headers",
            "unknown_status",
            src.invoice_headers.where(status.isNull() | ~status.isin(*KNOWN_STATUSES)),
        )
    )
    checks.append(
        _count(
            "promo_applications",
            "unknown_promotion",
            _orphans(src.promo_applications, "promotion_id", src.dimension("promotions"), "promotion_id"),
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def mark_batches(src: SourceTables) -> DataFrame:
    """Every sale batch with ``reason``: the first failing rule, or NULL for a clean row."""
    lines = src.invoice_lines.select("line_id", F.col("invoice_id").alias("_invoice"), F.lit(True).alias("_line"))
    headers = src.invoice_headers.select(F.col("invoice_id").alias("_invoice"), F.lit(True).alias("_header"))
    products = src.dimension("products").select("product_id", F.lit(True).alias("_product"))
    b = src.invoice_batches.join(lines, "line_id", "left").join(headers, "_invoice", "left")
    b = b.join(products, "product_id", "left")
    reason = (
        F.when(F.col("line_id").isNull() | F.col("_line").isNull(), F.lit("orphan_batch"))
        .when(F.col("_header").isNull(), F.lit("orphan_line"))
        .when(F.col("product_id").isNull() | F.col("_product").isNull(), F.lit("unknown_product"))
    )
    return b.withColumn("reason", reason).select(*SOURCE_SCHEMAS["invoice_batches"].fieldNames(), "reason")


def quarantine_bad_rows(src: SourceTables) -> DataFrame:
    """Quarantined sale batches with the reason they cannot be staged."""
    return mark_batches(src).where(F.col("reason").isNotNull()).select("batch_id", "line_id", "product_id", "reason")


def clean_batches(src: SourceTables) -> DataFrame:
    """Sale batches that pass every rule, with their columns unchanged."""
    return mark_batches(src).where(F.col("reason").isNull()).drop("reason")


def write_quarantine(src: SourceTables, root: str) -> tuple[str, str]:
    """Writes the clean and the quarantined batches as two Parquet tables under ``root``."""
    clean_path, bad_path = f"{root}/clean_batches", f"{root}/quarantined_batches"
    clean_batches(src).write.mode("error").parquet(clean_path)
    quarantine_bad_rows(src).write.mode("error").parquet(bad_path)
    return clean_path, bad_path


def duplicate_batches(src: SourceTables) -> DataFrame:
    """Groups of batch rows equal in every column but batch_id, within each batch table."""
    out = None
    for doc_type, table in (("sale", "invoice_batches"), ("return", "return_batches")):
        cols = [c for c in SOURCE_SCHEMAS[table].fieldNames() if c != "batch_id"]
        groups = src.table(table).groupBy(*cols).agg(
            F.count(F.lit(1)).alias("copies"), F.min("batch_id").alias("first_batch_id")
        )
        one = groups.where(F.col("copies") >= 2).select(
            F.lit(doc_type).alias("doc_type"), "first_batch_id", "line_id", "product_id", "batch_code", "copies"
        )
        out = one if out is None else out.unionByName(one)
    return out


def run_validate_sources(spark: SparkSession, location: str) -> DataFrame:
    return validate_sources(SourceTables(spark, location))


def run_quarantine_bad_rows(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Writes both tables to a fresh folder and returns the quarantine table read back."""
    src = SourceTables(spark, location)
    _, bad_path = write_quarantine(src, root or fresh_folder(spark, "quarantine"))
    return spark.read.parquet(bad_path)


def run_duplicate_batches(spark: SparkSession, location: str) -> DataFrame:
    return duplicate_batches(SourceTables(spark, location))
