"""Reference SQL (DuckDB dialect) for the document reports, over every business date.

Dates that default to the data (``as_of``) are the day after the newest business date.
"""

from __future__ import annotations

from salesmart.operators.staging_sql import BUSINESS_WINDOW_SQL, TAGGED_SQL

_W = f"WITH {BUSINESS_WINDOW_SQL.strip()},\n" + """
lt AS (SELECT invoice_id, count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(29,4)) AS line_net
       FROM invoice_lines GROUP BY invoice_id),
hw AS (SELECT h.* FROM invoice_headers h, win WHERE h.delivery_date BETWEEN win.lo AND win.hi)
"""

_MINUTES = (
    "CASE WHEN order_start_time IS NOT NULL AND order_complete_time IS NOT NULL "
    "AND order_complete_time >= order_start_time "
    "THEN (epoch_us(order_complete_time) - epoch_us(order_start_time)) / 60000000.0 END"
)

ORDER_BOOKER_PRODUCTIVITY_SQL = _W + f"""
SELECT order_booker_id, CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month,
       count(DISTINCT h.invoice_id) AS invoices, count(DISTINCT customer_id) AS outlets,
       CAST(coalesce(sum(lt.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(lt.line_net), 0) AS DECIMAL(29,4)) AS net_amount,
       CAST(coalesce(sum(lt.lines), 0) AS DOUBLE) / count(DISTINCT h.invoice_id) AS lines_per_invoice,
       avg({_MINUTES}) AS visit_minutes_avg
FROM hw h LEFT JOIN lt ON lt.invoice_id = h.invoice_id
WHERE lower(rtrim(status)) = 'settled' AND order_booker_id IS NOT NULL
GROUP BY ALL
"""

FILL_RATE_BY_SKU_SQL = _W + """
SELECT product_id, year, month, ordered, delivered,
       CASE WHEN ordered <> 0 THEN CAST(delivered AS DOUBLE) / ordered END AS fill_rate, short_batches
FROM (SELECT b.product_id, CAST(year(h.delivery_date) AS INTEGER) AS year, CAST(month(h.delivery_date) AS INTEGER) AS month,
             CAST(coalesce(sum(b.pieces_ordered), 0) AS BIGINT) AS ordered,
             CAST(coalesce(sum(b.pieces_delivered), 0) AS BIGINT) AS delivered,
             count(*) FILTER (WHERE b.pieces_delivered < b.pieces_ordered) AS short_batches
      FROM invoice_batches b JOIN invoice_lines l ON l.line_id = b.line_id JOIN hw h ON h.invoice_id = l.invoice_id
      GROUP BY ALL)
"""

PRICE_VARIANCE_BY_SKU_SQL = _W + """
, b AS (SELECT b.product_id, CAST(year(h.delivery_date) AS INTEGER) AS year, CAST(month(h.delivery_date) AS INTEGER) AS month,
               b.invoice_price_case AS price
        FROM invoice_batches b JOIN invoice_lines l ON l.line_id = b.line_id JOIN hw h ON h.invoice_id = l.invoice_id
        WHERE b.product_id IS NOT NULL AND b.invoice_price_case IS NOT NULL),
pc AS (SELECT product_id, year, month, price, count(*) AS n FROM b GROUP BY ALL),
lp AS (SELECT product_id, year, month, price AS list_price FROM (
           SELECT *, row_number() OVER (PARTITION BY product_id, year, month ORDER BY n DESC, price DESC) AS k FROM pc)
       WHERE k = 1)
SELECT b.product_id, b.year, b.month, any_value(lp.list_price) AS list_price, min(price) AS min_price,
       max(price) AS max_price, count(DISTINCT price) AS distinct_prices, count(*) AS row_count,
       count(*) FILTER (WHERE price <> lp.list_price) AS off_list_rows
FROM b JOIN lp USING (product_id, year, month) GROUP BY b.product_id, b.year, b.month
"""

INVOICE_SUMMARY_SQL = """
WITH pl AS (SELECT line_id, count(*) AS batches, sum(pieces_delivered) AS pieces, sum(net_amount) AS batch_net
            FROM invoice_batches GROUP BY line_id),
pi AS (SELECT l.invoice_id, count(*) AS line_count, coalesce(sum(pl.batches), 0) AS batch_count,
              coalesce(sum(pl.pieces), 0) AS pieces_delivered, CAST(sum(l.net_amount) AS DECIMAL(29,4)) AS line_net,
              CAST(sum(pl.batch_net) AS DECIMAL(29,4)) AS batch_net
       FROM invoice_lines l LEFT JOIN pl ON pl.line_id = l.line_id GROUP BY l.invoice_id)
SELECT h.invoice_id, h.invoice_code, h.delivery_date, CAST(coalesce(line_count, 0) AS BIGINT) AS line_count,
       CAST(coalesce(batch_count, 0) AS BIGINT) AS batch_count,
       CAST(coalesce(pieces_delivered, 0) AS BIGINT) AS pieces_delivered, line_net, batch_net,
       coalesce(line_net, 0) <> coalesce(batch_net, 0) AS net_mismatch
FROM invoice_headers h LEFT JOIN pi ON pi.invoice_id = h.invoice_id
"""

PENDING_SETTLEMENT_AGING_SQL = _W + """
, a AS (SELECT h.*, (SELECT hi FROM win) + 1 - h.invoice_date AS age FROM invoice_headers h
        WHERE lower(rtrim(status)) = 'pending' AND h.invoice_date < (SELECT hi FROM win) + 1)
SELECT distribution_id,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       count(DISTINCT a.invoice_id) AS invoices, CAST(coalesce(sum(lt.line_net), 0) AS DECIMAL(29,4)) AS net_amount
FROM a LEFT JOIN lt ON lt.invoice_id = a.invoice_id GROUP BY ALL
"""

LATE_ARRIVALS_SQL = _W + """
, x AS (SELECT h.*, synced_at IS NULL OR CAST(synced_at AS DATE) > date_trunc('month', delivery_date) + INTERVAL 1 MONTH AS late
        FROM invoice_headers h WHERE delivery_date IS NOT NULL)
SELECT CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month,
       count(*) AS invoices, count(*) FILTER (WHERE late) AS late_invoices,
       count(*) FILTER (WHERE late AND lower(rtrim(status)) = 'settled') AS settled_late_invoices,
       CAST(coalesce(sum(lt.line_net) FILTER (WHERE late), 0) AS DECIMAL(29,4)) AS late_net_amount
FROM x LEFT JOIN lt ON lt.invoice_id = x.invoice_id GROUP BY ALL
"""

DISCOUNT_OUTLIERS_SQL = _W + "," + TAGGED_SQL + """,
lb AS (SELECT line_id, sum(coalesce(total_discount, 0)) AS d FROM tagged WHERE doc_type = 'sale' AND line_id IS NOT NULL GROUP BY line_id),
bb AS (SELECT batch_id, sum(coalesce(total_discount, 0)) AS d FROM tagged WHERE doc_type = 'sale' AND batch_id IS NOT NULL GROUP BY batch_id),
ld AS (SELECT l.invoice_id, sum(lb.d) AS d FROM invoice_lines l LEFT JOIN lb ON lb.line_id = l.line_id GROUP BY l.invoice_id),
bd AS (SELECT l.invoice_id, sum(b.value_without_tax) AS value, sum(bb.d) AS d
       FROM invoice_batches b JOIN invoice_lines l ON l.line_id = b.line_id LEFT JOIN bb ON bb.batch_id = b.batch_id
       GROUP BY l.invoice_id),
inv AS (SELECT h.invoice_id, h.distribution_id, CAST(year(h.delivery_date) AS INTEGER) AS year,
               CAST(month(h.delivery_date) AS INTEGER) AS month,
               CAST(coalesce(ld.d, 0) + coalesce(bd.d, 0) AS DOUBLE) / CAST(bd.value AS DOUBLE) AS rate
        FROM hw h JOIN bd ON bd.invoice_id = h.invoice_id LEFT JOIN ld ON ld.invoice_id = h.invoice_id
        WHERE bd.value > 0),
st AS (SELECT distribution_id, year, month, avg(rate) AS mean_rate, stddev_pop(rate) AS std_rate FROM inv GROUP BY ALL)
SELECT inv.invoice_id, inv.distribution_id, inv.year, inv.month, rate, mean_rate, std_rate,
       (rate - mean_rate) / std_rate AS z
FROM inv JOIN st ON inv.distribution_id IS NOT DISTINCT FROM st.distribution_id AND inv.year = st.year AND inv.month = st.month
WHERE std_rate > 0 AND abs(rate - mean_rate) > 3 * std_rate
"""

PROMOTION_EFFECTIVENESS_SQL = _W + """
, a AS (SELECT a.*, coalesce(a.line_id, b.line_id) AS line FROM promo_applications a
        LEFT JOIN invoice_batches b ON b.batch_id = a.batch_id WHERE a.doc_type = 'sale'),
r AS (SELECT a.*, l.net_amount AS line_net, h.customer_id, CAST(year(h.delivery_date) AS INTEGER) AS year,
             CAST(month(h.delivery_date) AS INTEGER) AS month
      FROM a JOIN invoice_lines l ON l.line_id = a.line JOIN hw h ON h.invoice_id = l.invoice_id),
c AS (SELECT promotion_id, year, month, count(*) AS applications,
             CAST(coalesce(sum(total_discount), 0) AS DECIMAL(29,4)) AS total_discount,
             CAST(coalesce(sum(free_sku_quantity), 0) AS DECIMAL(29,4)) AS free_units,
             count(DISTINCT line) AS lines, count(DISTINCT customer_id) AS outlets
      FROM r GROUP BY ALL),
n AS (SELECT promotion_id, year, month, CAST(sum(line_net) AS DECIMAL(29,4)) AS promoted_net
      FROM (SELECT DISTINCT promotion_id, year, month, line, line_net FROM r) GROUP BY ALL)
SELECT c.*, n.promoted_net FROM c JOIN n ON c.promotion_id IS NOT DISTINCT FROM n.promotion_id
    AND c.year = n.year AND c.month = n.month
"""

RETURN_MATCHING_AUDIT_SQL = """
WITH r AS (SELECT rh.invoice_id, rh.sale_invoice_id FROM return_headers rh
           WHERE rh.sale_invoice_id IN (SELECT invoice_id FROM invoice_headers)),
ret AS (SELECT r.invoice_id, rl.product_id, r.sale_invoice_id,
               CAST(coalesce(sum(rl.pieces_delivered), 0) AS BIGINT) AS returned_pieces
        FROM return_lines rl JOIN r ON r.invoice_id = rl.invoice_id WHERE rl.product_id IS NOT NULL GROUP BY ALL),
sold AS (SELECT l.invoice_id AS sale_invoice_id, b.product_id, sum(b.pieces_delivered) AS s
         FROM invoice_batches b JOIN invoice_lines l ON l.line_id = b.line_id GROUP BY ALL)
SELECT ret.invoice_id, ret.product_id, ret.sale_invoice_id, returned_pieces,
       CAST(coalesce(sold.s, 0) AS BIGINT) AS sold_pieces, returned_pieces > coalesce(sold.s, 0) AS over_returned
FROM ret LEFT JOIN sold ON sold.sale_invoice_id = ret.sale_invoice_id AND sold.product_id = ret.product_id
"""

DANGLING_RETURN_LINKS_SQL = """
SELECT r.invoice_id, r.invoice_code, r.sale_invoice_id, r.invoice_date,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_count, l.net AS net_amount
FROM return_headers r
LEFT JOIN (SELECT invoice_id, count(*) AS n, CAST(sum(net_amount) AS DECIMAL(29,4)) AS net
           FROM return_lines GROUP BY invoice_id) l ON l.invoice_id = r.invoice_id
WHERE r.sale_invoice_id IS NOT NULL AND r.sale_invoice_id NOT IN (SELECT invoice_id FROM invoice_headers)
"""
