"""Declared schemas of the source extracts and of the tables this library writes.

Every source table is read under the schema declared here; nothing is inferred from
the files. The staging and fact column lists fix names, order and types of the
outputs, so every builder ends with ``conform`` against one of them.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "binary": T.BinaryType(),
}
_FIELD = re.compile(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)")
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def _type(name: str) -> T.DataType:
    m = _DECIMAL.fullmatch(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def struct(spec: str) -> T.StructType:
    """Builds a StructType from ``"name type, name type, ..."`` with nullable fields."""
    return T.StructType([T.StructField(n, _type(t), True) for n, t in _FIELD.findall(spec)])


_ITEM = (
    "product_id bigint, batch_code string, pieces_ordered int, pieces_delivered int, "
    "fmr_rate decimal(9,4), gst_rate decimal(9,4), advance_tax_rate decimal(9,4), "
    "further_tax_rate decimal(9,4), mrp_rate decimal(9,4), confectionary_tax_rate decimal(9,4), "
    "fmr_amount decimal(19,4), gst_value decimal(19,4), advance_tax_value decimal(19,4), "
    "further_tax_value decimal(19,4), mrp_value decimal(19,4), confectionary_tax_value decimal(19,4), "
    "invoice_price_case decimal(19,4), retail_price_case decimal(19,4), consumer_price_case decimal(19,4), "
    "value_without_tax decimal(19,4), total_tax decimal(19,4), total_value_with_tax decimal(19,4), "
    "net_amount decimal(19,4), trade_offer_amount decimal(19,4)"
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "invoice_headers": struct(
        "invoice_id bigint, distribution_id bigint, customer_id bigint, invoice_date date, "
        "delivery_date date, order_booker_id bigint, salesman_id bigint, van_id bigint, "
        "route_name string, invoice_code string, status string, order_start_time timestamp_ntz, "
        "order_complete_time timestamp_ntz, synchronized boolean, synced_at timestamp_ntz, "
        "latitude double, longitude double"
    ),
    "invoice_lines": struct(
        "line_id bigint, invoice_id bigint, trade_offer_percentage_value decimal(19,4), "
        "discount_value decimal(19,4), net_amount decimal(19,4)"
    ),
    "invoice_batches": struct("batch_id bigint, line_id bigint, " + _ITEM),
    "return_headers": struct(
        "invoice_id bigint, distribution_id bigint, customer_id bigint, invoice_date date, "
        "order_booker_id bigint, salesman_id bigint, van_id bigint, route_name string, "
        "invoice_code string, sale_invoice_id bigint"
    ),
    "return_lines": struct(
        "line_id bigint, invoice_id bigint, trade_offer_percentage_value decimal(19,4), "
        "discount_value decimal(19,4), " + _ITEM
    ),
    "return_batches": struct("batch_id bigint, line_id bigint, " + _ITEM),
    "promo_applications": struct(
        "doc_type string, line_id bigint, batch_id bigint, promotion_id bigint, "
        "total_discount decimal(19,4), free_sku_quantity decimal(19,4)"
    ),
    "promotions": struct(
        "promotion_id bigint, promotion_name string, tag_id bigint, tag_name string, "
        "start_date date, end_date date"
    ),
    "distributions": struct(
        "distribution_id bigint, legal_name string, distribution_type string, class_name string, "
        "level1_name string, level2_name string, level3_name string, level4_name string"
    ),
    "order_bookers": struct(
        "order_booker_id bigint, booker_name string, distribution_id bigint, active boolean"
    ),
    "outlets": struct(
        "customer_id bigint, outlet_name string, distribution_id bigint, channel string, "
        "sub_channel string, element string, sub_element_id bigint, sub_element string, "
        "sub_element_alias string, opened_date date"
    ),
    "products": struct(
        "product_id bigint, sku_name string, brand string, product_type string, category string, "
        "segment string, variant string, units_per_carton int, unit_weight decimal(12,3), "
        "tonnage_factor decimal(12,3)"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables that only planning jobs read; the mart loads without them.
SOURCE_SCHEMAS |= {
    "incentive_targets": struct("target_id bigint, order_booker_id bigint, target_month date, target_amount decimal(19,4)"),
    "incentive_slabs": struct("slab_id bigint, min_achievement decimal(9,4), payout_rate decimal(9,4)"),
}

ITEM_COLUMNS: tuple[str, ...] = tuple(f.name for f in struct(_ITEM).fields)

# The signed staging table: one row per sold batch, matched return batch or unmatched return line.
STAGING_SCHEMA = struct(
    "distribution_id bigint, customer_id bigint, invoice_date date, delivery_date date, "
    "status string, order_booker_id bigint, salesman_id bigint, van_id bigint, route_name string, "
    "invoice_code string, order_start_time timestamp_ntz, order_complete_time timestamp_ntz, "
    "synchronized boolean, latitude double, longitude double, product_id bigint, "
    "pieces_ordered int, pieces_delivered int, fmr_rate decimal(9,4), fmr_amount decimal(19,4), "
    "gst_rate decimal(9,4), gst_value decimal(19,4), advance_tax_rate decimal(9,4), "
    "advance_tax_value decimal(19,4), further_tax_rate decimal(9,4), further_tax_value decimal(19,4), "
    "mrp_rate decimal(9,4), mrp_value decimal(19,4), confectionary_tax_rate decimal(9,4), "
    "confectionary_tax_value decimal(19,4), invoice_price_case decimal(19,4), "
    "retail_price_case decimal(19,4), consumer_price_case decimal(19,4), "
    "value_without_tax decimal(19,4), total_tax decimal(19,4), total_value_with_tax decimal(19,4), "
    "net_amount decimal(19,4), trade_offer_amount decimal(19,4), "
    "trade_offer_percentage_value decimal(19,4), total_bill_discount decimal(19,4), "
    "other_discount decimal(19,4), free_sku_quantity decimal(19,4), rental_discount decimal(19,4), "
    "wholesale_discount decimal(19,4), loyalty_program_discount decimal(19,4), "
    "off_invoice_discount_a decimal(19,4), trade_offer_discount decimal(19,4), "
    "other_channel_discount decimal(19,4), off_invoice_discount_b decimal(19,4), "
    "visibility_discount decimal(19,4), off_invoice_discount_c decimal(19,4), batch_code string, "
    "txn_type string, discount_value decimal(19,4), discount_reversal decimal(19,4)"
)

STAGING_COLUMNS: tuple[str, ...] = tuple(STAGING_SCHEMA.fieldNames())

# The star model's sales fact; a key of -1 stands for a missing or unknown member.
SALES_FACT_SCHEMA = struct(
    "delivery_date date, distribution_key bigint, customer_key bigint, order_booker_key bigint, product_key bigint, "
    "txn_type string, pieces bigint, net_amount decimal(29,4), tax_amount decimal(29,4), total_discount decimal(29,4)"
)

# What each daily refresh showed, beside what all uploads give now.
REPORTED_SCHEMA = struct(
    "run_date date, distribution_id bigint, reported_net decimal(29,4), current_net decimal(29,4), "
    "reported_invoices bigint, current_invoices bigint"
)

_DISTRIBUTOR_KEYS = (
    "distribution_id bigint, distribution_type string, class_name string, distribution_name string, "
    "level1_name string, level2_name string, level3_name string, level4_name string, "
    "channel_name string, sub_channel string, element string, sub_element string, "
    "sub_element_id bigint"
)
_FACT_MEASURES = (
    "month int, year int, sales_month string, loose_pieces bigint, cases bigint, "
    "total_kg decimal(29,6), total_tons decimal(28,9), tax_amount decimal(29,4), "
    "total_net_amount decimal(29,4), invoice_count bigint, customer_count bigint, "
    "total_discount decimal(29,4), non_claimable_discount decimal(29,4), "
    "claimable_discount decimal(29,4), others decimal(29,4), rental_discount decimal(29,4), "
    "wholesale_discount decimal(29,4), loyalty_program_discount decimal(29,4), "
    "off_invoice_discount_a decimal(29,4), trade_offer_discount decimal(29,4), "
    "other_channel_discount decimal(29,4), off_invoice_discount_b decimal(29,4), "
    "visibility_discount decimal(29,4), off_invoice_discount_c decimal(29,4), "
    "loaded_at timestamp_ntz"
)
_BOOKER = "order_booker_id bigint, order_booker string"
_BRAND = "product_type string, category string, brand string"

FACT_SCHEMAS: dict[str, T.StructType] = {
    "fact_overall": struct(", ".join([_DISTRIBUTOR_KEYS, _BOOKER, _FACT_MEASURES])),
    "fact_brand": struct(", ".join([_DISTRIBUTOR_KEYS, _BOOKER, _BRAND, _FACT_MEASURES])),
    "fact_sku": struct(
        ", ".join([_DISTRIBUTOR_KEYS, _BOOKER, _BRAND, "segment string, variant string", _FACT_MEASURES])
    ),
    "fact_segment": struct(
        ", ".join(
            [
                _DISTRIBUTOR_KEYS,
                "sub_element_alias string",
                _BRAND,
                "segment string",
                _FACT_MEASURES,
                "gross_amount_with_tax decimal(29,4), gross_amount_without_tax decimal(29,4)",
            ]
        )
    ),
}

#: One state of a dimension member between two loads; open periods end on the last day there is.
DIMENSION_HISTORY_SCHEMA = struct("dimension string, member_id bigint, title string, valid_from date, valid_to date")
#: The outlets that a distributor served on a day, as a sketch that can be merged with others.
OUTLET_REACH_SCHEMA = struct("distribution_id bigint, customers binary, delivery_date date")
