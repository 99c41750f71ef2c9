"""Reference SQL (DuckDB dialect) for the history of reported figures: each run reads its own window."""

from __future__ import annotations

from salesmart.operators.staging_sql import BUSINESS_WINDOW_SQL

AS_REPORTED_HISTORY_SQL = f"""
WITH {BUSINESS_WINDOW_SQL.strip()},
runs AS (SELECT CAST(unnest(generate_series(lo + INTERVAL 1 DAY, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS run_date FROM win),
reportable AS (
    SELECT h.distribution_id, h.invoice_code, h.delivery_date AS day, h.synced_at AS uploaded, b.net_amount
    FROM invoice_headers h JOIN invoice_lines l USING (invoice_id) JOIN invoice_batches b USING (line_id)
    WHERE l.net_amount > 0.9 AND b.net_amount > 0.9 AND lower(rtrim(h.status)) = 'settled'
    UNION ALL
    SELECT h.distribution_id, h.invoice_code, h.invoice_date, TIMESTAMP '0001-01-01', -b.net_amount
    FROM return_headers h JOIN return_lines l USING (invoice_id) JOIN return_batches b USING (line_id)
    WHERE h.sale_invoice_id IS NOT NULL
    UNION ALL
    SELECT h.distribution_id, h.invoice_code, h.invoice_date, TIMESTAMP '0001-01-01', -l.net_amount
    FROM return_headers h JOIN return_lines l USING (invoice_id) WHERE h.sale_invoice_id IS NULL)
SELECT run_date, distribution_id,
       coalesce(sum(net_amount) FILTER (uploaded < run_date), 0) AS reported_net,
       coalesce(sum(net_amount), 0) AS current_net,
       count(DISTINCT invoice_code) FILTER (uploaded < run_date) AS reported_invoices,
       count(DISTINCT invoice_code) AS current_invoices
FROM runs JOIN reportable ON day < run_date AND day >= date_trunc('month', run_date - INTERVAL 1 DAY)
GROUP BY run_date, distribution_id
"""
