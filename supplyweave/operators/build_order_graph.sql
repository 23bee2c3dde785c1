-- Edges of the order layer: customers PLACED orders, and orders CONTAINS products.
WITH o AS {{include:silver_orders}}, i AS {{include:silver_order_items}}, c AS {{include:clean_customers}},
p AS {{include:clean_products}}
SELECT 'PLACED' AS edge_type, customer_id AS source_id, event_id AS target_id, CAST(NULL AS BIGINT) AS quantity,
       CASE WHEN NOT isnan(order_total) THEN order_total END AS amount
FROM o WHERE customer_id IN (SELECT customer_id FROM c)
UNION ALL
SELECT 'CONTAINS', event_id, product_id, CAST(sum(quantity) AS BIGINT),
       CASE WHEN NOT isnan(sum(line_total)) THEN sum(line_total) END
FROM i WHERE event_id IN (SELECT event_id FROM o) AND product_id IN (SELECT product_id FROM p)
GROUP BY event_id, product_id
