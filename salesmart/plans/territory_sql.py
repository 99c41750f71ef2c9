"""DuckDB statements with the expected results of the reports on places and visits."""

_KM = """2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
    + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""
_PLACED = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"

NEAREST_OUTLETS_SQL = f"""
WITH latest AS (
    SELECT customer_id, latitude, longitude FROM invoice_headers JOIN outlets USING (customer_id) WHERE {_PLACED}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_start_time DESC NULLS LAST, invoice_id DESC) = 1),
pairs AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id, {_KM.format(a='a', b='b')} AS distance_km
    FROM latest a JOIN latest b ON a.customer_id <> b.customer_id)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY distance_km, neighbour_id) AS rank, neighbour_id, distance_km
FROM pairs QUALIFY rank <= 5
"""

VISIT_PLAUSIBILITY_SQL = f"""
WITH visits AS (
    SELECT *, CAST(order_start_time AS DATE) AS visit_date, coalesce({_PLACED}, false) AS placed,
           row_number() OVER (PARTITION BY order_booker_id, CAST(order_start_time AS DATE)
                              ORDER BY order_start_time, order_complete_time, invoice_id) AS n
    FROM invoice_headers WHERE order_booker_id IS NOT NULL AND order_complete_time >= order_start_time),
gaps AS (
    SELECT b.order_booker_id, b.visit_date, b.n,
           greatest(0, coalesce(date_diff('microsecond', max(a.order_complete_time), any_value(b.order_start_time)), 0)) / 6e7 AS gap
    FROM visits b LEFT JOIN visits a ON a.order_booker_id = b.order_booker_id AND a.visit_date = b.visit_date AND a.n < b.n
    GROUP BY ALL),
moves AS (
    SELECT b.order_booker_id, b.visit_date, b.n, {_KM.format(a='a', b='b')} AS km,
           greatest(0, date_diff('microsecond', a.order_complete_time, b.order_start_time)) / 3.6e9 * 120 AS possible
    FROM visits b JOIN visits a ON a.order_booker_id = b.order_booker_id AND a.visit_date = b.visit_date AND a.n < b.n AND a.placed
    WHERE b.placed QUALIFY row_number() OVER (PARTITION BY b.order_booker_id, b.visit_date, b.n ORDER BY a.n DESC) = 1)
SELECT order_booker_id, visit_date, count(*) AS visits, max(gap) AS longest_gap_minutes,
       1 + count(*) FILTER (gap > 120) AS work_blocks, count(*) FILTER (km > 1 AND km > possible) AS impossible_moves
FROM gaps LEFT JOIN moves USING (order_booker_id, visit_date, n) GROUP BY ALL
"""
