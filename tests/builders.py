"""Small source tables built in the test, for exact expectations."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.tables import SourceTables


def _cast(value, data_type):
    name = data_type.typeName()
    if value is None:
        return None
    if name == "decimal" and not isinstance(value, Decimal):
        return Decimal(str(value))
    if name == "long" or name == "integer":
        return int(value)
    if name == "double":
        return float(value)
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"{name}: {sorted(unknown)}")
    data = [tuple(_cast(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> SourceTables:
    """A source handle over the given rows; tables not given are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return SourceTables.from_frames(spark, frames)


ITEM_ZERO = {
    "pieces_ordered": 0,
    "fmr_rate": 0,
    "gst_rate": 0,
    "advance_tax_rate": 0,
    "further_tax_rate": 0,
    "mrp_rate": 0,
    "confectionary_tax_rate": 0,
    "fmr_amount": 0,
    "gst_value": 0,
    "advance_tax_value": 0,
    "further_tax_value": 0,
    "mrp_value": 0,
    "confectionary_tax_value": 0,
    "invoice_price_case": 0,
    "retail_price_case": 0,
    "consumer_price_case": 0,
    "value_without_tax": 0,
    "total_tax": 0,
    "total_value_with_tax": 0,
    "trade_offer_amount": 0,
}


def item(product_id: int, pieces: int | None, net, **extra) -> dict:
    row = dict(ITEM_ZERO)
    row.update(product_id=product_id, pieces_delivered=pieces, pieces_ordered=pieces, net_amount=net,
               batch_code=f"BC{product_id}")
    row.update(extra)
    return row


DIMENSIONS = {
    "distributions": [
        {
            "distribution_id": 1,
            "legal_name": "North Traders",
            "distribution_type": "Urban",
            "class_name": "Class A",
            "level1_name": "Zone 1",
            "level2_name": "Region 1",
            "level3_name": "Area 1",
            "level4_name": "Territory 1",
        }
    ],
    "order_bookers": [{"order_booker_id": 1, "booker_name": "Booker One", "distribution_id": 1, "active": True}],
    "outlets": [
        {
            "customer_id": c,
            "outlet_name": f"Shop {c}",
            "distribution_id": 1,
            "channel": "General Trade",
            "sub_channel": "Retail",
            "element": "Grocery",
            "sub_element_id": 7,
            "sub_element": "Small",
            "sub_element_alias": "S",
            "opened_date": date(2020, 1, 1),
        }
        for c in (11, 12, 13)
    ],
    "products": [
        {
            "product_id": 101,
            "sku_name": "Alpha 1",
            "brand": "Alpha",
            "product_type": "Biscuit",
            "category": "Value",
            "segment": "Single",
            "variant": "Plain",
            "units_per_carton": 12,
            "unit_weight": 500,
            "tonnage_factor": None,
        },
        {
            "product_id": 102,
            "sku_name": "Beta 1",
            "brand": "Beta",
            "product_type": "Biscuit",
            "category": "Value",
            "segment": "Single",
            "variant": "Plain",
            "units_per_carton": 10,
            "unit_weight": 250,
            "tonnage_factor": 800,
        },
    ],
    "promotions": [
        {"promotion_id": 1, "promotion_name": "Rent", "tag_id": 1, "tag_name": "RentalDiscount"},
        {"promotion_id": 2, "promotion_name": "Wholesale", "tag_id": 2, "tag_name": "WholesaleDiscount"},
        {"promotion_id": 3, "promotion_name": "Other", "tag_id": 3, "tag_name": "Unlisted"},
        {"promotion_id": 4, "promotion_name": "Untagged", "tag_id": None, "tag_name": None},
    ],
}


def _header(invoice_id, customer, day, status, code):
    d = date(2024, 3, day)
    return {
        "invoice_id": invoice_id,
        "distribution_id": 1,
        "customer_id": customer,
        "invoice_date": d,
        "delivery_date": d,
        "order_booker_id": 1,
        "salesman_id": 1,
        "van_id": 1,
        "route_name": "R1",
        "invoice_code": code,
        "status": status,
    }


def worked_example(spark: SparkSession) -> SourceTables:
    """Three sales, a pending and a late invoice, two matched and one unmatched return."""
    headers = [
        _header(1, 11, 5, "Settled", "INV1"),
        _header(2, 12, 15, "Settled", "INV2"),
        _header(3, 11, 1, "Pending", "INV3"),
        _header(4, 11, 16, "Settled", "INV4"),
    ]
    lines = [
        {"line_id": 1001, "invoice_id": 1, "net_amount": 400, "discount_value": 7},
        {"line_id": 1002, "invoice_id": 1, "net_amount": Decimal("0.9")},
        {"line_id": 1003, "invoice_id": 2, "net_amount": Decimal("90.5")},
        {"line_id": 1004, "invoice_id": 2, "net_amount": 20},
        {"line_id": 1005, "invoice_id": 3, "net_amount": 50},
        {"line_id": 1006, "invoice_id": 4, "net_amount": 60},
    ]
    batches = [
        {"batch_id": 1, "line_id": 1001, **item(101, 30, 300)},
        {"batch_id": 2, "line_id": 1001, **item(101, 10, 100)},
        {"batch_id": 3, "line_id": 1002, **item(101, 1, Decimal("0.9"))},
        {"batch_id": 4, "line_id": 1003, **item(102, 9, 90)},
        {"batch_id": 5, "line_id": 1003, **item(102, 1, Decimal("0.5"))},
        {"batch_id": 6, "line_id": 1004, **item(101, 0, 20)},
        {"batch_id": 7, "line_id": 1005, **item(101, 5, 50)},
        {"batch_id": 8, "line_id": 1006, **item(101, 6, 60)},
    ]
    returns = [
        {**{k: v for k, v in _header(51, 11, 8, None, "RET1").items() if k not in ("status", "delivery_date")},
         "sale_invoice_id": 1},
        {**{k: v for k, v in _header(52, 13, 9, None, "RET2").items() if k not in ("status", "delivery_date")},
         "sale_invoice_id": None},
        {**{k: v for k, v in _header(53, 11, 9, None, "RET3").items() if k not in ("status", "delivery_date")},
         "sale_invoice_id": 1},
    ]
    return_lines = [
        {"line_id": 2001, "invoice_id": 51, **item(101, 14, 140)},
        {"line_id": 2002, "invoice_id": 52, **item(102, 4, 40, trade_offer_amount=2)},
        {"line_id": 2003, "invoice_id": 53, **item(101, 1, 10)},
    ]
    return_batches = [{"batch_id": 91, "line_id": 2001, **item(101, 14, 140, fmr_amount=3)}]
    promos = [
        {"doc_type": "sale", "line_id": 1001, "promotion_id": 1, "total_discount": 40, "free_sku_quantity": 2},
        {"doc_type": "sale", "line_id": 1001, "promotion_id": 3, "total_discount": 8, "free_sku_quantity": 0},
        {"doc_type": "sale", "line_id": 1001, "promotion_id": 4, "total_discount": 99, "free_sku_quantity": 0},
        {"doc_type": "sale", "batch_id": 1, "promotion_id": 2, "total_discount": 5, "free_sku_quantity": 0},
        {"doc_type": "sale", "line_id": 1003, "promotion_id": 1, "total_discount": 10, "free_sku_quantity": 0},
        {"doc_type": "sale", "line_id": 1004, "promotion_id": 1, "total_discount": 6, "free_sku_quantity": 0},
        {"doc_type": "return", "line_id": 2001, "promotion_id": 1, "total_discount": 14, "free_sku_quantity": 0},
    ]
    return sources(
        spark,
        invoice_headers=headers,
        invoice_lines=lines,
        invoice_batches=batches,
        return_headers=returns,
        return_lines=return_lines,
        return_batches=return_batches,
        promo_applications=promos,
        **DIMENSIONS,
    )
