"""Reference SQL for promotion uplift and assortment gaps."""

PROMOTION_UPLIFT_SQL = """
WITH sales AS (
  SELECT b.product_id, h.delivery_date AS d, b.pieces_delivered AS p, b.net_amount AS v
  FROM invoice_batches b JOIN invoice_lines l USING (line_id) JOIN invoice_headers h USING (invoice_id)
  WHERE lower(rtrim(h.status)) = 'settled' AND h.delivery_date IS NOT NULL
), promoted AS (
  SELECT DISTINCT a.promotion_id, b.product_id
  FROM promo_applications a JOIN invoice_batches b ON b.batch_id = a.batch_id OR b.line_id = a.line_id
  WHERE a.doc_type = 'sale' AND b.product_id IS NOT NULL
), runs AS (
  SELECT promotion_id, start_date, end_date, start_date - (end_date - start_date + 1)::INT AS base_start
  FROM promotions WHERE start_date <= end_date
), sums AS (
  SELECT promotion_id, product_id, any_value(base_start) AS lo, any_value(end_date) AS hi,
    coalesce(sum(p) FILTER (d >= start_date), 0) AS promo_pieces,
    coalesce(sum(p) FILTER (d < start_date), 0) AS base_pieces,
    coalesce(sum(v) FILTER (d >= start_date), 0) AS promo_net,
    coalesce(sum(v) FILTER (d < start_date), 0) AS base_net
  FROM promoted JOIN runs USING (promotion_id)
  LEFT JOIN sales USING (product_id)
  WHERE d IS NULL OR d BETWEEN base_start AND end_date GROUP BY 1, 2
  UNION ALL
  SELECT promotion_id, product_id, base_start, end_date, 0, 0, 0, 0
  FROM promoted JOIN runs USING (promotion_id)
  WHERE EXISTS (SELECT 1 FROM sales s WHERE s.product_id = promoted.product_id)
    AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.product_id = promoted.product_id AND s.d BETWEEN base_start AND end_date)
)
SELECT promotion_id, product_id, promo_pieces, base_pieces, promo_net, base_net,
  CASE WHEN base_pieces > 0 THEN promo_pieces / base_pieces - 1 END AS uplift,
  lo >= (SELECT min(d) FROM sales) AND hi <= (SELECT max(d) FROM sales) AS comparable
FROM sums
"""

ASSORTMENT_GAPS_SQL = """
WITH bought AS (
  SELECT h.customer_id, b.product_id, sum(b.pieces_delivered) AS pieces
  FROM invoice_batches b JOIN invoice_lines l USING (line_id) JOIN invoice_headers h USING (invoice_id)
  WHERE lower(rtrim(h.status)) = 'settled' AND h.delivery_date IS NOT NULL
    AND b.pieces_delivered > 0 AND b.product_id IS NOT NULL
  GROUP BY 1, 2
), members AS (
  SELECT customer_id, concat_ws('|', distribution_id, channel, sub_channel) AS g FROM outlets
  WHERE distribution_id IS NOT NULL AND channel IS NOT NULL AND sub_channel IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM bought)
), sizes AS (SELECT g, count(*) AS peers FROM members GROUP BY 1),
popular AS (
  SELECT g, product_id, count(*) AS peer_buyers, sum(pieces) AS pieces FROM bought JOIN members USING (customer_id) GROUP BY 1, 2
)
SELECT m.customer_id, p.product_id, s.peers, p.peer_buyers, p.peer_buyers / s.peers AS peer_share,
  p.pieces / p.peer_buyers AS pieces_per_buyer
FROM members m JOIN sizes s USING (g) JOIN popular p USING (g)
WHERE p.peer_buyers > 0.5 * s.peers
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = m.customer_id AND b.product_id = p.product_id)
"""
