-- Times of a week or more at or below the safety stock, per product and location.
WITH m AS (
    SELECT *, stock_on_hand_after <= safety_stock AS low FROM {{include:silver_inventory_movements}}
    WHERE event_timestamp < TIMESTAMP '2026-07-01'
),
ranked AS (
    SELECT *, row_number() OVER w AS n, lag(low) OVER w AS was_low FROM m
    WINDOW w AS (PARTITION BY product_id, location_type, location_id ORDER BY event_timestamp, event_id)
),
starts AS (SELECT * FROM ranked WHERE low AND was_low IS DISTINCT FROM true),
ends AS (
    SELECT s.product_id, s.location_type, s.location_id, s.event_timestamp AS started_at, s.n, min(e.n) AS end_n
    FROM starts s LEFT JOIN ranked e ON e.product_id = s.product_id AND e.location_type = s.location_type
        AND e.location_id = s.location_id AND e.n > s.n AND NOT e.low
    GROUP BY ALL
)
SELECT e.product_id, e.location_type, e.location_id, started_at, started_at + INTERVAL 7 DAY AS alerted_at,
    any_value(r.event_timestamp) FILTER (r.n = end_n) AS ended_at,
    CAST(min(r.stock_on_hand_after) FILTER (end_n IS NULL OR r.n < end_n) AS INTEGER) AS lowest_stock
FROM ends e JOIN ranked r ON r.product_id = e.product_id AND r.location_type = e.location_type
    AND r.location_id = e.location_id AND r.n >= e.n
GROUP BY e.product_id, e.location_type, e.location_id, started_at, e.n, end_n
HAVING started_at + INTERVAL 7 DAY <= coalesce(any_value(r.event_timestamp) FILTER (r.n = end_n), TIMESTAMP '2026-07-01')
