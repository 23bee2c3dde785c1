-- Spend per customer: headers joined to lines on order id, then to the customer.
WITH o AS {{include:silver_orders}},
items AS {{include:silver_order_items}},
c AS {{include:clean_customers}},
agg AS (
    SELECT o.customer_id, count(DISTINCT o.order_id) AS order_count,
           count(DISTINCT i.product_id) AS distinct_product_count,
           CAST(sum(i.quantity) AS BIGINT) AS total_items_purchased, sum(i.line_total) AS total_spend,
           avg(o.order_total) AS avg_order_value, max(o.event_timestamp) AS latest_order_timestamp
    FROM o LEFT JOIN items i ON o.order_id = i.order_id
    GROUP BY o.customer_id
)
SELECT a.customer_id, c.customer_name, c.country, c.city, c.customer_segment, c.loyalty_tier, c.loyalty_rank,
       a.order_count, a.distinct_product_count, a.total_items_purchased, a.total_spend, a.avg_order_value,
       a.latest_order_timestamp,
       CASE WHEN a.total_spend >= 10000 THEN 'high_value' WHEN a.total_spend >= 1000 THEN 'medium_value'
            ELSE 'low_value' END AS customer_value_band,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM agg a LEFT JOIN c USING (customer_id)
