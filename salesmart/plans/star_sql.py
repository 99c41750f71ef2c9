"""Reference SQL for the star model's sales fact."""

from salesmart.operators.staging_sql import REPORTABLE_ROWS_SQL

STAR_SCHEMA_SQL = f"""
SELECT r.delivery_date, coalesce(d.distribution_id, -1) AS distribution_key, coalesce(o.customer_id, -1) AS customer_key,
  coalesce(b.order_booker_id, -1) AS order_booker_key, coalesce(p.product_id, -1) AS product_key, r.txn_type,
  coalesce(sum(r.pieces_delivered), 0) AS pieces, coalesce(sum(r.net_amount), 0) AS net_amount,
  sum(coalesce(r.gst_value, 0) + coalesce(r.mrp_value, 0)) AS tax_amount,
  sum(coalesce(r.total_bill_discount, 0) + coalesce(r.other_discount, 0)) AS total_discount
FROM ({REPORTABLE_ROWS_SQL}) r
LEFT JOIN distributions d USING (distribution_id) LEFT JOIN outlets o ON o.customer_id = r.customer_id
LEFT JOIN order_bookers b ON b.order_booker_id = r.order_booker_id LEFT JOIN products p ON p.product_id = r.product_id
GROUP BY ALL
"""
