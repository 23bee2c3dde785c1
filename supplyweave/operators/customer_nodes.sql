-- Customer nodes: clean customers with order count, spend and value band.
WITH c AS {{include:clean_customers}},
o AS {{include:customer_order_summary}}
SELECT c.customer_id, c.customer_name, c.country, c.city, c.customer_segment, c.loyalty_tier, o.order_count,
       o.total_spend, o.customer_value_band, CAST(NULL AS BOOLEAN) AS active_flag, CAST(now() AS TIMESTAMP) AS updated_at
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
