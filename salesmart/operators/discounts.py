"""Promotion tagging, discount buckets and piece totals.

Applied promotions are classified through the promotion lookup into the nine
discount categories and summed per line and per batch in one pass of conditional
sums (one shuffle, partial aggregation before it). The piece total of a line is the
denominator that spreads line-level discount over the line's batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import DISCOUNT_CATEGORIES, MONEY_SUM
from salesmart.sources.tables import SourceTables


CATEGORY_OF_TAG_SQL = (
    "CASE lower(rtrim(tag_name)) "
    + " ".join(f"WHEN '{name.lower()}' THEN '{column}'" for column, name in DISCOUNT_CATEGORIES)
    + " END"
)


def category_of(tag: Column | None = None) -> Column:
    """The staging column the ``tag_name`` feeds, or NULL for a tag outside the nine."""
    return F.expr(CATEGORY_OF_TAG_SQL)


def tag_promotions(applications: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each applied promotion with its tag name and category.

    Applications whose promotion is unknown, or whose promotion has no tag, are left
    out. Exact repeats are kept.
    """
    tags = promotions.where(F.col("tag_name").isNotNull()).select("promotion_id", "tag_name")
    return applications.join(tags, "promotion_id", "inner").select(
        "doc_type",
        "line_id",
        "batch_id",
        "promotion_id",
        "total_discount",
        "free_sku_quantity",
        "tag_name",
        category_of().alias("category"),
    )


def tagged_applications(src: SourceTables) -> DataFrame:
    return tag_promotions(src.promo_applications, src.dimension("promotions"))


def bucket_measures() -> list[Column]:
    """Total discount, free units and one conditional sum per category."""
    amount = "coalesce(total_discount, 0)"
    out = [
        f"CAST(sum({amount}) AS {MONEY_SUM}) AS total_discount",
        f"CAST(sum(coalesce(free_sku_quantity, 0)) AS {MONEY_SUM}) AS free_sku_quantity",
    ]
    out += [
        f"CAST(sum(CASE WHEN category = '{column}' THEN {amount} ELSE 0 END) AS {MONEY_SUM}) AS {column}"
        for column, _ in DISCOUNT_CATEGORIES
    ]
    return [F.expr(e) for e in out]


def discount_buckets(tagged: DataFrame, key: str) -> DataFrame:
    """Per (doc_type, key): the bucket measures over tagged applications with ``key`` set."""
    return tagged.where(F.col(key).isNotNull()).groupBy("doc_type", key).agg(*bucket_measures())


def line_discount_buckets(tagged: DataFrame) -> DataFrame:
    return discount_buckets(tagged, "line_id")


def batch_discount_buckets(tagged: DataFrame) -> DataFrame:
    return discount_buckets(tagged, "batch_id")


def piece_totals(batches: DataFrame) -> DataFrame:
    """Pieces delivered per line over its batches; lines totalling 0 or nothing are left out."""
    return (
        batches.groupBy("line_id")
        .agg(F.sum("pieces_delivered").cast("bigint").alias("pieces_delivered"))
        .where(F.col("pieces_delivered").isNotNull() & (F.col("pieces_delivered") != 0))
    )


def line_piece_totals(src: SourceTables) -> DataFrame:
    sale = piece_totals(src.invoice_batches).select(F.lit("sale").alias("doc_type"), "*")
    ret = piece_totals(src.return_batches).select(F.lit("return").alias("doc_type"), "*")
    return sale.unionByName(ret)
