"""Monthly fact tables at four grains over reportable staging rows.

A grain is data: which dimension joins it needs and which titles it groups by. Every
grain is built from staging rather than rolled up from a finer fact, because the
distinct counts cannot be summed and each grain drops its own rows on missing keys.

Dimension joins are inner joins: a NULL or unknown id, or a NULL grouped title,
drops the row from that fact only. Dimensions are broadcast when their counted size
allows it; outlets grow with the business, so they fall back to a shuffle join
(adaptive execution splits a hot outlet's partition).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import CATEGORY_COLUMNS, MONEY_SUM
from salesmart.functions.periods import DateWindow, stamp_period
from salesmart.operators.staging import build_staging, reportable_rows
from salesmart.sources.schemas import FACT_SCHEMAS
from salesmart.sources.tables import SourceTables

DISTRIBUTOR_KEYS = (
    "distribution_id",
    "distribution_type",
    "class_name",
    "distribution_name",
    "level1_name",
    "level2_name",
    "level3_name",
    "level4_name",
)
CHANNEL_KEYS = ("channel_name", "sub_channel", "element", "sub_element", "sub_element_id")
PERIOD_KEYS = ("month", "year", "sales_month")
BOOKER_KEYS = ("order_booker_id", "order_booker")


@dataclass(frozen=True)
class Grain:
    name: str
    with_order_booker: bool
    product_titles: tuple[str, ...]
    with_alias: bool = False
    gross_amounts: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        keys = DISTRIBUTOR_KEYS + CHANNEL_KEYS
        if self.with_alias:
            keys += ("sub_element_alias",)
        if self.with_order_booker:
            keys += BOOKER_KEYS
        return keys + self.product_titles + PERIOD_KEYS


OVERALL = Grain("fact_overall", True, ())
BRAND = Grain("fact_brand", True, ("product_type", "category", "brand"))
SKU = Grain("fact_sku", True, ("product_type", "category", "brand", "segment", "variant"))
SEGMENT = Grain(
    "fact_segment",
    False,
    ("product_type", "category", "brand", "segment"),
    with_alias=True,
    gross_amounts=True,
)
GRAINS = {g.name: g for g in (OVERALL, BRAND, SKU, SEGMENT)}

PRODUCT_FACTORS = ("units_per_carton", "unit_weight", "tonnage_factor")


def distributor_dimension(src: SourceTables) -> DataFrame:
    d = src.dimension("distributions")
    return d.select(
        "distribution_id",
        "distribution_type",
        "class_name",
        F.col("legal_name").alias("distribution_name"),
        "level1_name",
        "level2_name",
        "level3_name",
        "level4_name",
    )


def channel_dimension(src: SourceTables, with_alias: bool) -> DataFrame:
    o = src.dimension("outlets")
    cols = [
        "customer_id",
        F.col("channel").alias("channel_name"),
        "sub_channel",
        "element",
        "sub_element",
        "sub_element_id",
    ]
    if with_alias:
        cols.append("sub_element_alias")
    return o.select(*cols)


def booker_dimension(src: SourceTables) -> DataFrame:
    return src.dimension("order_bookers").select(
        "order_booker_id", F.col("booker_name").alias("order_booker")
    )


def product_dimension(src: SourceTables, titles: tuple[str, ...]) -> DataFrame:
    return src.dimension("products").select("product_id", *PRODUCT_FACTORS, *titles)


def enrich(rows: DataFrame, src: SourceTables, grain: Grain) -> DataFrame:
    """Joins the grain's dimensions and drops rows lacking any grouped value."""
    out = rows.join(distributor_dimension(src), "distribution_id", "inner")
    out = out.join(channel_dimension(src, grain.with_alias), "customer_id", "inner")
    if grain.with_order_booker:
        out = out.join(booker_dimension(src), "order_booker_id", "inner")
    out = out.join(product_dimension(src, grain.product_titles), "product_id", "inner")
    keys = [k for k in grain.keys if k not in PERIOD_KEYS]
    return out.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))


# Row-level volume expressions (SQL text) over staging joined to the product factors.
ROW_CASES_SQL = "CASE WHEN units_per_carton <> 0 THEN pieces_delivered div units_per_carton END"
ROW_LOOSE_SQL = f"pieces_delivered - units_per_carton * ({ROW_CASES_SQL})"
ROW_KG_SQL = "CAST(CAST(pieces_delivered AS decimal(10,0)) * unit_weight / 1000 AS decimal(22,6))"
ROW_TONS_SQL = (
    f"CAST({ROW_KG_SQL} / CASE WHEN tonnage_factor IS NULL OR tonnage_factor = 0 "
    "THEN CAST(1000 AS decimal(12,3)) ELSE tonnage_factor END AS decimal(28,9))"
)


def row_cases() -> Column:
    """Whole cases of one row, cut toward zero; nothing when the carton size is NULL or 0."""
    return F.expr(ROW_CASES_SQL)


def row_loose_pieces() -> Column:
    return F.expr(ROW_LOOSE_SQL)


def row_kg() -> Column:
    return F.expr(ROW_KG_SQL)


def row_tons() -> Column:
    return F.expr(ROW_TONS_SQL)


def _measures(texts: list[str]) -> list[Column]:
    return [F.expr(t) for t in texts]


def volume_measures() -> list[Column]:
    return _measures(
        [
            f"CAST(sum({ROW_LOOSE_SQL}) AS bigint) AS loose_pieces",
            f"CAST(sum({ROW_CASES_SQL}) AS bigint) AS cases",
            f"CAST(sum({ROW_KG_SQL}) AS decimal(29,6)) AS total_kg",
            f"CAST(sum({ROW_TONS_SQL}) AS decimal(28,9)) AS total_tons",
        ]
    )


def value_measures() -> list[Column]:
    return _measures(
        [
            f"CAST(sum(coalesce(gst_value, 0) + coalesce(mrp_value, 0)) AS {MONEY_SUM}) AS tax_amount",
            f"CAST(sum(net_amount) AS {MONEY_SUM}) AS total_net_amount",
        ]
    )


def count_measures() -> list[Column]:
    return _measures(
        [
            "count(DISTINCT invoice_code) AS invoice_count",
            "count(DISTINCT customer_id) AS customer_count",
        ]
    )


def discount_measures() -> list[Column]:
    return _measures(
        [f"CAST(sum(coalesce(total_bill_discount, 0) + coalesce(other_discount, 0)) AS {MONEY_SUM}) AS total_discount"]
        + [f"CAST(sum({c}) AS {MONEY_SUM}) AS {c}" for c in CATEGORY_COLUMNS]
    )


def gross_measures() -> list[Column]:
    return _measures(
        [
            f"CAST(sum(total_value_with_tax - further_tax_value - advance_tax_value) AS {MONEY_SUM}) AS gross_amount_with_tax",
            f"CAST(sum(total_value_with_tax - total_tax) AS {MONEY_SUM}) AS gross_amount_without_tax",
        ]
    )


def aggregate_grain(enriched: DataFrame, grain: Grain, loaded_at: datetime) -> DataFrame:
    """Groups enriched rows to the grain and evaluates every measure in one aggregate."""
    measures = volume_measures() + value_measures() + count_measures() + discount_measures()
    if grain.gross_amounts:
        measures += gross_measures()
    out = stamp_period(enriched).groupBy(*grain.keys).agg(*measures)
    constants = {
        "non_claimable_discount": f"CAST(0 AS {MONEY_SUM})",
        "claimable_discount": f"CAST(0 AS {MONEY_SUM})",
        "others": f"CAST(0 AS {MONEY_SUM})",
        "loaded_at": f"CAST('{loaded_at.isoformat(sep=' ')}' AS timestamp_ntz)",
    }
    return out.selectExpr(
        *[
            f"CAST({constants.get(f.name, '`' + f.name + '`')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in FACT_SCHEMAS[grain.name].fields
        ]
    )


def fact_from_staging(
    staging: DataFrame, src: SourceTables, grain: Grain, loaded_at: datetime
) -> DataFrame:
    """A fact over staging rows already limited to the wanted window."""
    return aggregate_grain(enrich(reportable_rows(staging), src, grain), grain, loaded_at)


def build_fact(src: SourceTables, grain: Grain, win: DateWindow, loaded_at: datetime) -> DataFrame:
    """A fact for the window straight from the sources, staging computed on the way."""
    return fact_from_staging(build_staging(src, win), src, grain, loaded_at)


def mark_kept(rows: DataFrame, src: SourceTables, grain: Grain) -> DataFrame:
    """Rows with a boolean ``kept``: whether the grain's joins and NULL-title rule keep them.

    Left joins with a presence marker per dimension give the same answer as the inner
    joins of ``enrich`` without losing the dropped rows.
    """
    dims = [
        ("distribution_id", distributor_dimension(src)),
        ("customer_id", channel_dimension(src, grain.with_alias)),
    ]
    if grain.with_order_booker:
        dims.append(("order_booker_id", booker_dimension(src)))
    dims.append(("product_id", product_dimension(src, grain.product_titles).drop(*PRODUCT_FACTORS)))
    out = rows
    markers = []
    for i, (key, dim) in enumerate(dims):
        marker = f"_found{i}"
        titles = [c for c in dim.columns if c != key]
        dim = dim.select(key, *[F.col(c).alias(f"_d{i}_{c}") for c in titles], F.lit(True).alias(marker))
        out = out.join(dim, key, "left")
        markers.append(F.col(marker).isNotNull() & F.col(key).isNotNull())
        markers += [F.col(f"_d{i}_{c}").isNotNull() for c in titles]
    kept = markers[0]
    for m in markers[1:]:
        kept = kept & m
    helper = [c for c in out.columns if c.startswith("_")]
    return out.withColumn("kept", kept).drop(*helper)
