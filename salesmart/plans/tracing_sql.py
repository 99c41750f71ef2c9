"""Reference SQL for recall traces and return origins."""

BATCH_RECALL_TRACE_SQL = """
WITH moves AS (
  SELECT b.product_id, b.batch_code, h.customer_id, b.pieces_delivered AS sold, NULL AS returned, h.delivery_date
  FROM invoice_batches b JOIN invoice_lines l USING (line_id) JOIN invoice_headers h USING (invoice_id)
  WHERE lower(rtrim(h.status)) = 'settled'
  UNION ALL
  SELECT b.product_id, b.batch_code, h.customer_id, NULL, b.pieces_delivered, NULL
  FROM return_batches b JOIN return_lines l USING (line_id) JOIN return_headers h ON h.invoice_id = l.invoice_id
  WHERE h.sale_invoice_id IS NOT NULL
  UNION ALL
  SELECT l.product_id, l.batch_code, h.customer_id, NULL, l.pieces_delivered, NULL
  FROM return_lines l JOIN return_headers h USING (invoice_id)
  WHERE h.sale_invoice_id IS NULL
)
SELECT product_id, upper(trim(batch_code)) AS batch_code, customer_id,
  coalesce(sum(sold), 0) AS sold_pieces, coalesce(sum(returned), 0) AS returned_pieces,
  coalesce(sum(sold), 0) - coalesce(sum(returned), 0) AS remaining_pieces,
  min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM moves GROUP BY 1, 2, 3
"""

UNMATCHED_RETURN_ORIGINS_SQL = """
WITH lines AS (
  SELECT l.line_id, l.product_id, l.pieces_delivered, h.customer_id, h.invoice_date
  FROM return_lines l JOIN return_headers h USING (invoice_id) WHERE h.sale_invoice_id IS NULL
), sales AS (
  SELECT h.invoice_id, h.customer_id, h.delivery_date, b.product_id, sum(b.pieces_delivered) AS pieces
  FROM invoice_batches b JOIN invoice_lines l USING (line_id) JOIN invoice_headers h USING (invoice_id)
  WHERE lower(rtrim(h.status)) = 'settled' AND b.pieces_delivered > 0 GROUP BY ALL
)
SELECT l.line_id, l.pieces_delivered AS returned_pieces, s.invoice_id AS likely_invoice_id,
  l.invoice_date - s.delivery_date AS days_since_sale, s.pieces AS sold_pieces
FROM lines l LEFT JOIN sales s
  ON s.customer_id = l.customer_id AND s.product_id = l.product_id AND s.delivery_date <= l.invoice_date
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY s.delivery_date DESC NULLS LAST, s.invoice_id DESC) = 1
"""
