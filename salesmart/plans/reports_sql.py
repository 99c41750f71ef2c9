"""Reference SQL (DuckDB dialect) for the mart reports and reconciliations, over every business date."""

from __future__ import annotations

from salesmart.functions.columns import CATEGORY_COLUMNS
from salesmart.operators.facts import GRAINS
from salesmart.operators.facts_sql import (
    FACT_BRAND_SQL,
    FACT_OVERALL_SQL,
    FACT_SEGMENT_SQL,
    FACT_SKU_SQL,
    _enriched,
)
from salesmart.operators.staging_sql import STAGING_CTES

_CATS_SUM = " + ".join(f"coalesce({c}, 0)" for c in CATEGORY_COLUMNS)

STAGING_CONTROL_TOTALS_SQL = STAGING_CTES + """
SELECT delivery_date, txn_type, count(*) AS row_count, CAST(sum(pieces_delivered) AS BIGINT) AS pieces_delivered,
       CAST(sum(net_amount) AS DECIMAL(29,4)) AS net_amount,
       CAST(sum(coalesce(total_bill_discount, 0) + coalesce(other_discount, 0)) AS DECIMAL(29,4)) AS total_discount,
       count(DISTINCT invoice_code) AS invoice_count
FROM staging GROUP BY delivery_date, txn_type
"""

CATEGORY_RECONCILIATION_SQL = STAGING_CTES + f"""
SELECT year, month, txn_type, total_discount, categorised,
       CAST(total_discount - categorised AS DECIMAL(29,4)) AS uncategorised
FROM (SELECT CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month, txn_type,
             CAST(sum(coalesce(total_bill_discount, 0) + coalesce(other_discount, 0)) AS DECIMAL(29,4)) AS total_discount,
             CAST(sum({_CATS_SUM}) AS DECIMAL(29,4)) AS categorised
      FROM staging GROUP BY ALL)
"""

DISTRIBUTOR_PERFORMANCE_SQL = f"""
SELECT distribution_id, distribution_name, year, month,
       CAST(sum(total_net_amount) AS DECIMAL(29,4)) AS total_net_amount, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(sum(loose_pieces) AS BIGINT) AS loose_pieces, CAST(sum(total_tons) AS DECIMAL(28,9)) AS total_tons,
       CAST(sum(tax_amount) AS DECIMAL(29,4)) AS tax_amount, CAST(sum(total_discount) AS DECIMAL(29,4)) AS total_discount
FROM ({FACT_OVERALL_SQL}) f GROUP BY ALL
"""

_CAT_SUMS = ", ".join(f"CAST(sum({c}) AS DECIMAL(29,4)) AS {c}" for c in CATEGORY_COLUMNS)

DISCOUNT_LEAKAGE_SQL = f"""
SELECT *, CAST(total_discount - ({_CATS_SUM}) AS DECIMAL(29,4)) AS uncategorised,
       CASE WHEN total_net_amount + total_discount <> 0
            THEN CAST(total_discount AS DOUBLE) / CAST(total_net_amount + total_discount AS DOUBLE) END AS leakage_ratio
FROM (SELECT product_type, category, brand, segment, variant, year, month,
             CAST(sum(total_net_amount) AS DECIMAL(29,4)) AS total_net_amount,
             CAST(sum(total_discount) AS DECIMAL(29,4)) AS total_discount, {_CAT_SUMS}
      FROM ({FACT_SKU_SQL}) f GROUP BY ALL)
"""

_SEG = GRAINS["fact_segment"]

HIERARCHY_ROLLUP_SQL = (
    STAGING_CTES
    + ", "
    + _enriched(_SEG)
    + """
, g AS (
    SELECT CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month,
           level1_name, level2_name, level3_name, level4_name, channel_name, sub_channel, category, brand, segment,
           GROUPING(level1_name, level2_name, level3_name, level4_name, channel_name, sub_channel,
                    category, brand, segment) AS gid,
           CAST(sum(net_amount) AS DECIMAL(29,4)) AS total_net_amount,
           CAST(sum(CASE WHEN units_per_carton <> 0 THEN pieces_delivered // units_per_carton END) AS BIGINT) AS cases,
           CAST(sum(CAST(pieces_delivered AS DECIMAL(18,0)) * unit_weight / 1000) AS DECIMAL(29,6)) AS total_kg,
           CAST(sum(coalesce(total_bill_discount, 0) + coalesce(other_discount, 0)) AS DECIMAL(29,4)) AS total_discount,
           count(DISTINCT invoice_code) AS invoice_count, count(DISTINCT customer_id) AS customer_count
    FROM enriched
    GROUP BY GROUPING SETS ((year(delivery_date), month(delivery_date)),
        (year(delivery_date), month(delivery_date), level1_name),
        (year(delivery_date), month(delivery_date), level1_name, level2_name),
        (year(delivery_date), month(delivery_date), level1_name, level2_name, level3_name),
        (year(delivery_date), month(delivery_date), level1_name, level2_name, level3_name, level4_name),
        (year(delivery_date), month(delivery_date), channel_name),
        (year(delivery_date), month(delivery_date), channel_name, sub_channel),
        (year(delivery_date), month(delivery_date), category),
        (year(delivery_date), month(delivery_date), category, brand),
        (year(delivery_date), month(delivery_date), category, brand, segment)))
SELECT year, month,
       CASE WHEN level1_name IS NOT NULL THEN 'region' WHEN channel_name IS NOT NULL THEN 'channel'
            WHEN category IS NOT NULL THEN 'product' ELSE 'all' END AS hierarchy,
       CAST(CASE WHEN level1_name IS NOT NULL THEN (level1_name IS NOT NULL)::INT + (level2_name IS NOT NULL)::INT
                      + (level3_name IS NOT NULL)::INT + (level4_name IS NOT NULL)::INT
                 WHEN channel_name IS NOT NULL THEN 1 + (sub_channel IS NOT NULL)::INT
                 WHEN category IS NOT NULL THEN 1 + (brand IS NOT NULL)::INT + (segment IS NOT NULL)::INT
                 ELSE 0 END AS INTEGER) AS depth,
       coalesce(level1_name, channel_name, category) AS label1,
       coalesce(level2_name, sub_channel, brand) AS label2,
       coalesce(level3_name, segment) AS label3,
       level4_name AS label4,
       total_net_amount, cases, total_kg, total_discount, invoice_count, customer_count
FROM g
"""
)


def _drops_sql() -> str:
    parts = []
    for name, grain in GRAINS.items():
        dims = [
            "LEFT JOIN distributions d ON d.distribution_id = r.distribution_id",
            "LEFT JOIN outlets o ON o.customer_id = r.customer_id",
        ]
        checks = [
            "d.distribution_id IS NOT NULL", "d.distribution_type IS NOT NULL", "d.class_name IS NOT NULL",
            "d.legal_name IS NOT NULL", "d.level1_name IS NOT NULL", "d.level2_name IS NOT NULL",
            "d.level3_name IS NOT NULL", "d.level4_name IS NOT NULL", "o.customer_id IS NOT NULL",
            "o.channel IS NOT NULL", "o.sub_channel IS NOT NULL", "o.element IS NOT NULL",
            "o.sub_element IS NOT NULL", "o.sub_element_id IS NOT NULL",
        ]
        if grain.with_alias:
            checks.append("o.sub_element_alias IS NOT NULL")
        if grain.with_order_booker:
            dims.append("LEFT JOIN order_bookers ob ON ob.order_booker_id = r.order_booker_id")
            checks += ["ob.order_booker_id IS NOT NULL", "ob.booker_name IS NOT NULL"]
        dims.append("LEFT JOIN products p ON p.product_id = r.product_id")
        checks.append("p.product_id IS NOT NULL")
        checks += [f"p.{t} IS NOT NULL" for t in grain.product_titles]
        parts.append(
            f"SELECT '{name}' AS fact_name, CAST(year(r.delivery_date) AS INTEGER) AS year, "
            f"CAST(month(r.delivery_date) AS INTEGER) AS month, count(*) AS dropped_rows, "
            f"CAST(sum(coalesce(r.net_amount, 0)) AS DECIMAL(29,4)) AS dropped_net_amount "
            f"FROM reportable r {' '.join(dims)} WHERE NOT ({' AND '.join(checks)}) GROUP BY ALL"
        )
    return STAGING_CTES + "\n UNION ALL ".join(parts)


UNKNOWN_DIMENSION_DROPS_SQL = _drops_sql()

DISCOUNT_ALLOCATION_CHECK_SQL = STAGING_CTES + """
SELECT s.line_id, lb.total_discount AS line_discount, s.allocated,
       CAST(lb.total_discount - s.allocated AS DECIMAL(29,4)) AS unallocated
FROM (SELECT line_id, CAST(sum(total_bill_discount) AS DECIMAL(29,4)) AS allocated FROM sales GROUP BY line_id) s
JOIN lb ON lb.doc_type = 'sale' AND lb.line_id = s.line_id
WHERE lb.total_discount <> 0
"""

_RECONCILED = ("total_net_amount", "total_kg", "total_tons", "cases", "loose_pieces", "total_discount", "tax_amount")


def _stack(body: str, name: str) -> str:
    sums = ", ".join(f"CAST(sum({m}) AS DECIMAL(38,9)) AS {m}" for m in _RECONCILED)
    return (
        f"(UNPIVOT (SELECT year, month, {sums} FROM ({body}) GROUP BY year, month) "
        f"ON {', '.join(_RECONCILED)} INTO NAME measure VALUE {name})"
    )


_STAGED_ROWS = (
    STAGING_CTES
    + """
SELECT CAST(year(r.delivery_date) AS INTEGER) AS year, CAST(month(r.delivery_date) AS INTEGER) AS month,
       r.net_amount AS total_net_amount,
       CAST(CAST(r.pieces_delivered AS DECIMAL(18,0)) * p.unit_weight / 1000 AS DECIMAL(22,6)) AS total_kg,
       CAST(CAST(sign(CAST(r.pieces_delivered AS HUGEINT) * CAST(round(p.unit_weight * 1000) AS HUGEINT)) *
            ((2 * abs(CAST(r.pieces_delivered AS HUGEINT) * CAST(round(p.unit_weight * 1000) AS HUGEINT)) * 1000000 + f.f)
             // (2 * f.f)) AS DECIMAL(38,0)) * 0.000000001 AS DECIMAL(28,9)) AS total_tons,
       CASE WHEN p.units_per_carton <> 0 THEN r.pieces_delivered // p.units_per_carton END AS cases,
       r.pieces_delivered - p.units_per_carton * (CASE WHEN p.units_per_carton <> 0
           THEN r.pieces_delivered // p.units_per_carton END) AS loose_pieces,
       coalesce(r.total_bill_discount, 0) + coalesce(r.other_discount, 0) AS total_discount,
       coalesce(r.gst_value, 0) + coalesce(r.mrp_value, 0) AS tax_amount
FROM reportable r
LEFT JOIN products p ON p.product_id = r.product_id
LEFT JOIN (SELECT product_id, CAST(round(CASE WHEN tonnage_factor IS NULL OR tonnage_factor = 0 THEN 1000
                                           ELSE tonnage_factor END * 1000) AS HUGEINT) AS f FROM products) f
       ON f.product_id = r.product_id
"""
)

CROSS_GRAIN_RECONCILIATION_SQL = f"""
SELECT s.year, s.month, s.measure,
       coalesce(o.overall, 0) AS overall, coalesce(b.brand, 0) AS brand, coalesce(k.sku, 0) AS sku,
       coalesce(g.segment, 0) AS segment, coalesce(s.staging, 0) AS staging
FROM {_stack(_STAGED_ROWS, 'staging')} s
LEFT JOIN {_stack(FACT_OVERALL_SQL, 'overall')} o USING (year, month, measure)
LEFT JOIN {_stack(FACT_BRAND_SQL, 'brand')} b USING (year, month, measure)
LEFT JOIN {_stack(FACT_SKU_SQL, 'sku')} k USING (year, month, measure)
LEFT JOIN {_stack(FACT_SEGMENT_SQL, 'segment')} g USING (year, month, measure)
"""

DISCOUNT_LOSS_REPORT_SQL = STAGING_CTES + """
, scope_lines AS (SELECT DISTINCT line_id, CAST(year(delivery_date) AS INTEGER) AS year,
                         CAST(month(delivery_date) AS INTEGER) AS month FROM sales),
scope_batches AS (SELECT batch_id, CAST(year(delivery_date) AS INTEGER) AS year,
                         CAST(month(delivery_date) AS INTEGER) AS month FROM sales),
apps AS (SELECT a.*, p.promotion_id IS NOT NULL AS tagged,
                CASE lower(rtrim(p.tag_name)) WHEN 'rentaldiscount' THEN 1 WHEN 'wholesalediscount' THEN 1
                     WHEN 'loyaltyprogramdiscount' THEN 1 WHEN 'offinvoicediscounta' THEN 1
                     WHEN 'tradeofferdiscount' THEN 1 WHEN 'otherchanneldiscount' THEN 1
                     WHEN 'offinvoicediscountb' THEN 1 WHEN 'visibilitydiscount' THEN 1
                     WHEN 'offinvoicediscountc' THEN 1 END AS known
         FROM promo_applications a
         LEFT JOIN (SELECT * FROM promotions WHERE tag_name IS NOT NULL) p ON p.promotion_id = a.promotion_id
         WHERE a.doc_type = 'sale'),
scoped AS (SELECT apps.*, s.year, s.month FROM apps JOIN scope_lines s ON s.line_id = apps.line_id
           UNION ALL
           SELECT apps.*, s.year, s.month FROM apps JOIN scope_batches s ON s.batch_id = apps.batch_id),
totals AS (SELECT line_id FROM invoice_batches GROUP BY line_id
           HAVING sum(pieces_delivered) IS NOT NULL AND sum(pieces_delivered) <> 0),
causes AS (
    SELECT year, month, 'untagged' AS cause, sum(coalesce(total_discount, 0)) AS amount
    FROM scoped WHERE NOT tagged GROUP BY ALL
    UNION ALL
    SELECT year, month, 'other_tag', sum(coalesce(total_discount, 0)) FROM scoped WHERE tagged AND known IS NULL GROUP BY ALL
    UNION ALL
    SELECT s.year, s.month, 'zero_pieces', sum(lb.total_discount) FROM scope_lines s
    JOIN lb ON lb.doc_type = 'sale' AND lb.line_id = s.line_id
    WHERE s.line_id NOT IN (SELECT line_id FROM totals WHERE line_id IS NOT NULL) GROUP BY ALL
    UNION ALL
    SELECT CAST(year(delivery_date) AS INTEGER), CAST(month(delivery_date) AS INTEGER), 'not_reportable',
           sum(coalesce(total_bill_discount, 0) + coalesce(other_discount, 0))
    FROM sales WHERE NOT (net_amount > 0.9 AND lower(rtrim(status)) = 'settled') OR net_amount IS NULL OR status IS NULL
    GROUP BY ALL)
SELECT year, month, cause, CAST(amount AS DECIMAL(29,4)) AS amount FROM causes WHERE amount <> 0
"""
