"""Reference SQL (DuckDB dialect) for the sales reports, over every business date."""

from __future__ import annotations

from salesmart.operators.staging_sql import STAGING_CTES

_R = STAGING_CTES + ", r AS (SELECT *, CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month FROM reportable)\n"

TOP_SKUS_BY_NET_SQL = _R + """
SELECT * FROM (
    SELECT distribution_id, year, month, product_id, net_amount,
           CAST(rank() OVER (PARTITION BY distribution_id, year, month ORDER BY net_amount DESC) AS INTEGER) AS net_rank
    FROM (SELECT distribution_id, year, month, product_id, CAST(sum(net_amount) AS DECIMAL(29,4)) AS net_amount
          FROM r GROUP BY ALL) WHERE net_amount IS NOT NULL)
WHERE net_rank <= 10
"""

ROUTE_PERFORMANCE_SQL = _R + """
SELECT distribution_id, lower(trim(route_name)) AS route, year, month,
       count(DISTINCT invoice_code) AS invoice_count, count(DISTINCT customer_id) AS outlet_count,
       CAST(sum(net_amount) AS DECIMAL(29,4)) AS net_amount,
       CASE WHEN count(DISTINCT invoice_code) <> 0
            THEN CAST(sum(net_amount) AS DOUBLE) / count(DISTINCT invoice_code) END AS drop_size
FROM r GROUP BY distribution_id, lower(trim(route_name)), year, month
"""

RUNNING_MTD_SALES_SQL = _R + """
SELECT distribution_id, delivery_date, day_net,
       CAST(sum(day_net) OVER (PARTITION BY distribution_id, date_trunc('month', delivery_date)
                               ORDER BY delivery_date) AS DECIMAL(29,4)) AS mtd_net
FROM (SELECT distribution_id, delivery_date, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(29,4)) AS day_net
      FROM r GROUP BY ALL)
"""

SKU_MIX_BY_CHANNEL_SQL = _R + """
SELECT channel, brand, year, month, net_amount,
       CASE WHEN sum(net_amount) OVER (PARTITION BY channel, year, month) <> 0
            THEN CAST(net_amount AS DOUBLE) / CAST(sum(net_amount) OVER (PARTITION BY channel, year, month) AS DOUBLE) END AS share
FROM (SELECT o.channel, p.brand, r.year, r.month, CAST(sum(r.net_amount) AS DECIMAL(29,4)) AS net_amount
      FROM r JOIN outlets o ON o.customer_id = r.customer_id JOIN products p ON p.product_id = r.product_id
      WHERE o.channel IS NOT NULL AND p.brand IS NOT NULL GROUP BY ALL)
"""

PARETO_SKUS_SQL = _R + """
SELECT distribution_id, product_id, net_amount, net_position,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM (SELECT *, CAST(row_number() OVER w AS INTEGER) AS net_position, sum(net_amount) OVER w AS cum,
             sum(net_amount) OVER (PARTITION BY distribution_id) AS total
      FROM (SELECT distribution_id, product_id, CAST(sum(net_amount) AS DECIMAL(29,4)) AS net_amount
            FROM r GROUP BY ALL HAVING sum(net_amount) > 0)
      WINDOW w AS (PARTITION BY distribution_id ORDER BY net_amount DESC, product_id ASC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE cum - net_amount < 0.8 * total
"""

MONTHLY_GROWTH_SQL = _R + """
, m AS (SELECT p.brand, r.year, r.month, r.year * 12 + r.month - 1 AS mi,
               CAST(sum(r.net_amount) AS DECIMAL(29,4)) AS net_amount
        FROM r JOIN products p ON p.product_id = r.product_id WHERE p.brand IS NOT NULL GROUP BY ALL)
SELECT m.brand, m.year, m.month, m.net_amount, pm.net_amount AS prev_month_net,
       CASE WHEN pm.net_amount <> 0 THEN CAST(m.net_amount - pm.net_amount AS DOUBLE) / CAST(pm.net_amount AS DOUBLE) END AS mom_growth,
       py.net_amount AS prev_year_net,
       CASE WHEN py.net_amount <> 0 THEN CAST(m.net_amount - py.net_amount AS DOUBLE) / CAST(py.net_amount AS DOUBLE) END AS yoy_growth
FROM m LEFT JOIN m pm ON pm.brand = m.brand AND pm.mi = m.mi - 1
       LEFT JOIN m py ON py.brand = m.brand AND py.mi = m.mi - 12
"""

SALES_RETURN_SUMMARY_SQL = _R + """
SELECT distribution_id, year, month, sales_net, returns_net,
       CAST(sales_net + returns_net AS DECIMAL(29,4)) AS net_amount,
       CASE WHEN sales_net <> 0 THEN CAST(-returns_net AS DOUBLE) / CAST(sales_net AS DOUBLE) END AS return_share
FROM (SELECT distribution_id, year, month,
             CAST(coalesce(sum(net_amount) FILTER (WHERE txn_type = 'Sales'), 0) AS DECIMAL(29,4)) AS sales_net,
             CAST(coalesce(sum(net_amount) FILTER (WHERE txn_type = 'Return'), 0) AS DECIMAL(29,4)) AS returns_net
      FROM r GROUP BY ALL)
"""

RETURN_RATE_BY_SKU_SQL = _R + """
SELECT product_id, year, month, sold_pieces, returned_pieces,
       CASE WHEN sold_pieces <> 0 THEN CAST(returned_pieces AS DOUBLE) / sold_pieces END AS return_rate
FROM (SELECT product_id, year, month,
             CAST(coalesce(sum(pieces_delivered) FILTER (WHERE txn_type = 'Sales'), 0) AS BIGINT) AS sold_pieces,
             CAST(-coalesce(sum(pieces_delivered) FILTER (WHERE txn_type = 'Return'), 0) AS BIGINT) AS returned_pieces
      FROM r GROUP BY ALL)
"""

TAX_SUMMARY_SQL = _R + """
SELECT distribution_id, year, month,
       CAST(coalesce(sum(gst_value), 0) AS DECIMAL(29,4)) AS gst_value,
       CAST(coalesce(sum(advance_tax_value), 0) AS DECIMAL(29,4)) AS advance_tax_value,
       CAST(coalesce(sum(further_tax_value), 0) AS DECIMAL(29,4)) AS further_tax_value,
       CAST(coalesce(sum(mrp_value), 0) AS DECIMAL(29,4)) AS mrp_value,
       CAST(coalesce(sum(confectionary_tax_value), 0) AS DECIMAL(29,4)) AS confectionary_tax_value,
       CAST(coalesce(sum(total_tax), 0) AS DECIMAL(29,4)) AS total_tax,
       CAST(coalesce(sum(fmr_amount), 0) AS DECIMAL(29,4)) AS fmr_amount
FROM r GROUP BY ALL
"""

FREE_GOODS_SUMMARY_SQL = _R + """
SELECT brand, year, month, free_units, pieces,
       CASE WHEN pieces <> 0 THEN 100 * CAST(free_units AS DOUBLE) / pieces END AS free_per_100_pieces
FROM (SELECT p.brand, r.year, r.month, CAST(sum(r.free_sku_quantity) AS DECIMAL(29,4)) AS free_units,
             CAST(sum(r.pieces_delivered) AS BIGINT) AS pieces
      FROM r JOIN products p ON p.product_id = r.product_id WHERE p.brand IS NOT NULL GROUP BY ALL)
"""

OUTLET_MONTHLY_PURCHASES_SQL = _R + """
SELECT customer_id, year, month, count(DISTINCT invoice_code) AS invoices,
       count(DISTINCT product_id) AS products,
       CAST(coalesce(sum(pieces_delivered), 0) AS BIGINT) AS pieces,
       CAST(sum(net_amount) AS DECIMAL(29,4)) AS net_amount
FROM r GROUP BY ALL
"""

VAN_LOAD_SUMMARY_SQL = _R + """
SELECT van_id, delivery_date,
       CAST(sum(CASE WHEN ok THEN pieces_delivered // units_per_carton END) AS BIGINT) AS cases,
       CAST(sum(CASE WHEN ok THEN pieces_delivered - units_per_carton * (pieces_delivered // units_per_carton) END) AS BIGINT) AS loose_pieces,
       CAST(sum(CAST(pieces_delivered AS DECIMAL(18,0)) * unit_weight / 1000) AS DECIMAL(29,6)) AS total_kg,
       count(DISTINCT invoice_code) AS invoices, count(DISTINCT customer_id) AS outlets
FROM (SELECT r.*, p.units_per_carton, p.unit_weight,
             r.pieces_delivered IS NOT NULL AND p.units_per_carton IS NOT NULL AND p.units_per_carton <> 0 AS ok
      FROM r JOIN products p ON p.product_id = r.product_id WHERE r.txn_type = 'Sales')
GROUP BY van_id, delivery_date
"""
