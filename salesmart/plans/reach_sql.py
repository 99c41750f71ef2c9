"""DuckDB statement that counts exactly what the stored sketches estimate."""

from salesmart.operators.staging_sql import REPORTABLE_ROWS_SQL

EXACT_OUTLET_REACH_SQL = f"""
WITH r AS (SELECT distribution_id, customer_id, delivery_date FROM ({REPORTABLE_ROWS_SQL})),
bounds AS (SELECT least((SELECT min(delivery_date) FROM invoice_headers), (SELECT min(invoice_date) FROM return_headers)) AS lo,
                  greatest((SELECT max(delivery_date) FROM invoice_headers), (SELECT max(invoice_date) FROM return_headers)) AS hi),
ranges AS (SELECT last_day(CAST(m AS DATE)) AS range_end, d AS range_days
           FROM bounds, unnest(generate_series(date_trunc('month', lo), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m), (VALUES (7), (30), (90), (365)) AS v(d)
           WHERE last_day(CAST(m AS DATE)) <= hi),
asked AS (SELECT * FROM r JOIN ranges ON delivery_date <= range_end AND delivery_date > range_end - range_days)
SELECT distribution_id, range_end, range_days, count(DISTINCT customer_id) AS customer_count
FROM asked WHERE distribution_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT NULL, range_end, range_days, count(DISTINCT customer_id) FROM asked GROUP BY ALL
"""
