-- Lines sold and brought back per product, with refunds and the most frequent reason.
WITH sold AS (SELECT product_id, count(*) AS n FROM {{include:silver_order_items}} GROUP BY product_id),
r AS (
    SELECT * FROM (SELECT DISTINCT ON (return_id) * FROM return_movements)
    WHERE product_id IS NOT NULL AND return_status <> 'rejected'
),
back AS (
    SELECT product_id, count(*) AS n, sum(CASE WHEN isnan(refund_amount) THEN 0 ELSE coalesce(refund_amount, 0) END) AS refunds
    FROM r GROUP BY product_id
),
reason AS (
    SELECT product_id, return_reason FROM r GROUP BY product_id, return_reason
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, return_reason) = 1
)
SELECT coalesce(sold.product_id, back.product_id) AS product_id, coalesce(sold.n, 0) AS sold_line_count,
    coalesce(back.n, 0) AS returned_line_count, CASE WHEN sold.n > 0 THEN coalesce(back.n, 0) / sold.n END AS return_rate,
    coalesce(refunds, 0.0) AS refund_total, return_reason AS main_return_reason
FROM sold FULL JOIN back ON sold.product_id = back.product_id
LEFT JOIN reason ON reason.product_id = coalesce(sold.product_id, back.product_id)
