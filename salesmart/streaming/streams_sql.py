"""Reference SQL (DuckDB dialect) for what the streams hold once every row has arrived."""

from __future__ import annotations

from salesmart.operators.staging_sql import BUILD_STAGING_SQL

STREAM_STAGING_SQL = BUILD_STAGING_SQL

STREAM_PROMO_SPEND_SQL = """
SELECT a.promotion_id, a.doc_type, p.tag_name, count(*) AS applications,
       CAST(sum(coalesce(a.total_discount, 0)) AS DECIMAL(29,4)) AS total_discount,
       CAST(sum(coalesce(a.free_sku_quantity, 0)) AS DECIMAL(29,4)) AS free_units
FROM promo_applications a LEFT JOIN promotions p ON p.promotion_id = a.promotion_id
GROUP BY a.promotion_id, a.doc_type, p.tag_name
"""

STREAM_DAILY_NET_SQL = """
WITH h AS (SELECT invoice_id, distribution_id, delivery_date,
                  coalesce(synced_at < CAST(delivery_date + 4 AS TIMESTAMP), false) AS on_time
           FROM invoice_headers WHERE lower(rtrim(status)) = 'settled' AND delivery_date IS NOT NULL),
v AS (SELECT invoice_id, sum(net_amount) AS net FROM invoice_lines GROUP BY invoice_id)
SELECT h.distribution_id, h.delivery_date, count(*) FILTER (WHERE on_time) AS invoices,
       CAST(coalesce(sum(v.net) FILTER (WHERE on_time), 0) AS DECIMAL(29,4)) AS net_amount,
       count(*) FILTER (WHERE NOT on_time) AS late_invoices
FROM h LEFT JOIN v ON v.invoice_id = h.invoice_id GROUP BY h.distribution_id, h.delivery_date
"""

STREAM_RETURN_MATCHING_SQL = """
SELECT r.invoice_id AS return_id, r.distribution_id, r.sale_invoice_id, r.invoice_date AS return_date,
       s.invoice_date AS sale_date, r.invoice_date - s.invoice_date AS days_since_sale
FROM return_headers r LEFT JOIN invoice_headers s
  ON s.invoice_id = r.sale_invoice_id AND s.invoice_date BETWEEN r.invoice_date - 90 AND r.invoice_date
WHERE r.sale_invoice_id IS NOT NULL
"""

STREAM_SILENT_OUTLETS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, delivery_date FROM invoice_headers
           WHERE lower(rtrim(status)) = 'settled' AND delivery_date IS NOT NULL AND customer_id IS NOT NULL),
n AS (SELECT *, lead(delivery_date) OVER w AS next, row_number() OVER w AS delivery_days
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY delivery_date))
SELECT customer_id, delivery_date AS last_delivery, delivery_date + 60 AS alert_date, delivery_days
FROM n WHERE (next IS NULL OR next > delivery_date + 60) AND delivery_date + 60 < (SELECT max(delivery_date) FROM d)
"""
