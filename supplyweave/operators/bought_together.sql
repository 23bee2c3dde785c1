-- Pairs of products in the same order, against what chance would give.
WITH lines AS (SELECT DISTINCT event_id, product_id FROM {{include:silver_order_items}}),
sold AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
shared AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM lines a JOIN lines b ON a.event_id = b.event_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, s.n AS shared_order_count, a.n AS order_count_a, b.n AS order_count_b,
    CAST(s.n AS DOUBLE) * (SELECT count(DISTINCT event_id) FROM lines) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM shared s JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b WHERE s.n >= 3
