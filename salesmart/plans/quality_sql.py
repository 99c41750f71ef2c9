"""Reference SQL (DuckDB dialect) for the quality checks and outlet reports."""

from __future__ import annotations

from salesmart.operators.staging_sql import BUSINESS_WINDOW_SQL


def _orphan(table: str, rule: str, child: str, key: str, parent: str, parent_key: str, extra: str = "TRUE") -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations FROM {child} c "
        f"WHERE {extra} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key})"
    )


VALIDATE_SOURCES_SQL = "\nUNION ALL ".join(
    [
        _orphan("invoice_lines", "orphan_line", "invoice_lines", "invoice_id", "invoice_headers", "invoice_id"),
        _orphan("invoice_batches", "orphan_batch", "invoice_batches", "line_id", "invoice_lines", "line_id"),
        _orphan("return_lines", "orphan_line", "return_lines", "invoice_id", "return_headers", "invoice_id"),
        _orphan("return_batches", "orphan_batch", "return_batches", "line_id", "return_lines", "line_id"),
    ]
    + [_orphan(t, "unknown_product", t, "product_id", "products", "product_id") for t in ("invoice_batches", "return_lines", "return_batches")]
    + [
        q
        for t in ("invoice_headers", "return_headers")
        for q in (
            _orphan(t, "unknown_distributor", t, "distribution_id", "distributions", "distribution_id"),
            _orphan(t, "unknown_outlet", t, "customer_id", "outlets", "customer_id"),
            _orphan(t, "unknown_order_booker", t, "order_booker_id", "order_bookers", "order_booker_id",
                    "c.order_booker_id IS NOT NULL"),
        )
    ]
    + [
        "SELECT 'invoice_headers', 'unknown_status', count(*) FROM invoice_headers "
        "WHERE status IS NULL OR lower(rtrim(status)) NOT IN ('settled', 'pending', 'cancelled')",
        _orphan("promo_applications", "unknown_promotion", "promo_applications", "promotion_id", "promotions", "promotion_id"),
    ]
)

QUARANTINE_BAD_ROWS_SQL = """
SELECT b.batch_id, b.line_id, b.product_id,
       CASE WHEN l.line_id IS NULL THEN 'orphan_batch'
            WHEN h.invoice_id IS NULL THEN 'orphan_line'
            ELSE 'unknown_product' END AS reason
FROM invoice_batches b
LEFT JOIN invoice_lines l ON l.line_id = b.line_id
LEFT JOIN invoice_headers h ON h.invoice_id = l.invoice_id
LEFT JOIN products p ON p.product_id = b.product_id
WHERE l.line_id IS NULL OR h.invoice_id IS NULL OR p.product_id IS NULL
"""

_ITEM = (
    "product_id, batch_code, pieces_ordered, pieces_delivered, fmr_rate, gst_rate, advance_tax_rate, "
    "further_tax_rate, mrp_rate, confectionary_tax_rate, fmr_amount, gst_value, advance_tax_value, "
    "further_tax_value, mrp_value, confectionary_tax_value, invoice_price_case, retail_price_case, "
    "consumer_price_case, value_without_tax, total_tax, total_value_with_tax, net_amount, trade_offer_amount"
)

DUPLICATE_BATCHES_SQL = f"""
SELECT 'sale' AS doc_type, min(batch_id) AS first_batch_id, line_id, product_id, batch_code, count(*) AS copies
FROM invoice_batches GROUP BY line_id, {_ITEM} HAVING count(*) >= 2
UNION ALL
SELECT 'return', min(batch_id), line_id, product_id, batch_code, count(*)
FROM return_batches GROUP BY line_id, {_ITEM} HAVING count(*) >= 2
"""

_ACTIVITY = f"""WITH {BUSINESS_WINDOW_SQL.strip()},
lt AS (SELECT invoice_id, CAST(sum(net_amount) AS DECIMAL(29,4)) AS line_net FROM invoice_lines GROUP BY invoice_id),
act AS (
    SELECT h.customer_id, min(h.delivery_date) AS first_date, max(h.delivery_date) AS last_date,
           CAST((SELECT hi FROM win) + 1 - max(h.delivery_date) AS INTEGER) AS days_since_last,
           CAST(count(DISTINCT date_trunc('month', h.delivery_date)) AS INTEGER) AS active_months,
           count(DISTINCT h.invoice_id) AS invoices,
           CAST(coalesce(sum(lt.line_net), 0) AS DECIMAL(29,4)) AS net_amount
    FROM invoice_headers h LEFT JOIN lt ON lt.invoice_id = h.invoice_id
    WHERE lower(rtrim(h.status)) = 'settled' AND h.delivery_date IS NOT NULL
      AND h.delivery_date < (SELECT hi FROM win) + 1 {{lower}}
    GROUP BY h.customer_id)
"""

OUTLET_ACTIVITY_RECENCY_SQL = _ACTIVITY.format(lower="") + "SELECT * FROM act"

OUTLET_RFM_SEGMENTS_SQL = _ACTIVITY.format(
    lower="AND h.delivery_date >= (SELECT hi FROM win) + 1 - 365"
) + """
, s AS (
    SELECT customer_id, days_since_last, invoices, net_amount, count(*) OVER () AS n,
           rank() OVER (ORDER BY days_since_last DESC) - 1 AS br,
           rank() OVER (ORDER BY invoices ASC) - 1 AS bf,
           rank() OVER (ORDER BY net_amount ASC) - 1 AS bm
    FROM act)
SELECT customer_id, days_since_last, invoices, net_amount,
       CAST(1 + floor(5 * br / n) AS INTEGER) AS recency_score,
       CAST(1 + floor(5 * bf / n) AS INTEGER) AS frequency_score,
       CAST(1 + floor(5 * bm / n) AS INTEGER) AS monetary_score,
       CAST(1 + floor(5 * br / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * bf / n) AS INTEGER)::VARCHAR
           || CAST(1 + floor(5 * bm / n) AS INTEGER)::VARCHAR AS segment
FROM s
"""

NEW_VS_LOST_OUTLETS_SQL = """
WITH a AS (SELECT DISTINCT distribution_id, customer_id, year(delivery_date) * 12 + month(delivery_date) - 1 AS m
           FROM invoice_headers WHERE lower(rtrim(status)) = 'settled' AND delivery_date IS NOT NULL
             AND distribution_id IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT distribution_id, customer_id, min(m) AS first_m FROM a GROUP BY ALL),
span AS (SELECT distribution_id, min(m) AS lo, max(m) AS hi FROM a GROUP BY distribution_id),
spine AS (SELECT distribution_id, unnest(range(lo, hi + 1)) AS m FROM span)
SELECT s.distribution_id, CAST(s.m // 12 AS INTEGER) AS year, CAST(s.m % 12 + 1 AS INTEGER) AS month,
       (SELECT count(*) FROM a WHERE a.distribution_id = s.distribution_id AND a.m = s.m) AS active_outlets,
       (SELECT count(*) FROM f WHERE f.distribution_id = s.distribution_id AND f.first_m = s.m) AS new_outlets,
       (SELECT count(*) FROM a JOIN f USING (distribution_id, customer_id)
        WHERE a.distribution_id = s.distribution_id AND a.m = s.m AND f.first_m <> s.m
          AND NOT EXISTS (SELECT 1 FROM a p WHERE p.distribution_id = a.distribution_id
                          AND p.customer_id = a.customer_id AND p.m = s.m - 1)) AS returning_outlets,
       (SELECT count(*) FROM a p WHERE p.distribution_id = s.distribution_id AND p.m = s.m - 1
          AND NOT EXISTS (SELECT 1 FROM a c WHERE c.distribution_id = p.distribution_id
                          AND c.customer_id = p.customer_id AND c.m = s.m)) AS lost_outlets
FROM spine s
"""
