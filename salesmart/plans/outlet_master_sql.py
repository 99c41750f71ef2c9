"""DuckDB statement with the expected master records, given the groups of duplicate outlets."""

#: Expects a table ``duplicate_groups`` with ``customer_id`` and ``group_id``.
SHOP_RECORDS_SQL = r"""
WITH sales AS (
    SELECT customer_id, max(delivery_date) AS last_date, count(*) AS invoices, sum(net) AS net
    FROM invoice_headers LEFT JOIN (SELECT invoice_id, sum(net_amount) AS net FROM invoice_lines GROUP BY invoice_id) USING (invoice_id)
    WHERE lower(rtrim(status)) = 'settled' AND delivery_date IS NOT NULL GROUP BY customer_id),
r AS (
    SELECT coalesce(group_id, customer_id) AS master_id, o.*, last_date, invoices, net
    FROM outlets o LEFT JOIN duplicate_groups USING (customer_id) LEFT JOIN sales USING (customer_id)),
t AS (
    SELECT master_id, col, regexp_replace(val, '^\s+|\s+$', '', 'g') AS val, last_date, customer_id
    FROM (SELECT master_id, last_date, customer_id, unnest(['outlet_name', 'channel', 'sub_channel']) AS col,
                 unnest([outlet_name, channel, sub_channel]) AS val FROM r)),
c AS (
    SELECT master_id, col, val FROM t WHERE val <> ''
    QUALIFY row_number() OVER (PARTITION BY master_id, col ORDER BY last_date DESC NULLS LAST, customer_id) = 1)
SELECT master_id, count(*) AS registrations,
       (SELECT val FROM c WHERE c.master_id = r.master_id AND col = 'outlet_name') AS outlet_name,
       (SELECT val FROM c WHERE c.master_id = r.master_id AND col = 'channel') AS channel,
       (SELECT val FROM c WHERE c.master_id = r.master_id AND col = 'sub_channel') AS sub_channel,
       min(opened_date) AS opened_date, CAST(coalesce(sum(invoices), 0) AS BIGINT) AS invoices,
       CAST(coalesce(sum(net), 0) AS DECIMAL(29,4)) AS net_amount
FROM r GROUP BY master_id
"""
