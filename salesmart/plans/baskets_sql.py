"""Reference SQL (DuckDB dialect) for basket pairs: brute-force self-join of basket items."""

BASKET_PAIRS_SQL = """
WITH win AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT delivery_date AS d FROM invoice_headers UNION ALL SELECT invoice_date FROM return_headers)),
items AS (SELECT DISTINCT l.invoice_id, b.product_id FROM invoice_batches b JOIN invoice_lines l ON l.line_id = b.line_id
          JOIN invoice_headers h ON h.invoice_id = l.invoice_id, win
          WHERE b.product_id IS NOT NULL AND lower(rtrim(h.status)) = 'settled' AND h.delivery_date BETWEEN win.lo AND win.hi),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM items),
s AS (SELECT product_id, count(*) AS c FROM items GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_invoices
      FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 20)
SELECT product_a, product_b, pair_invoices, pair_invoices / n AS support, pair_invoices / sa.c AS confidence_ab,
       pair_invoices / sb.c AS confidence_ba, (pair_invoices / n) / ((sa.c / n) * (sb.c / n)) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = product_a AND sb.product_id = product_b
"""
