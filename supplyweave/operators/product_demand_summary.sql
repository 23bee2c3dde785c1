-- Demand per sold product: lines joined to every header sharing the order id, then to the product.
WITH items AS {{include:silver_order_items}},
o AS {{include:silver_orders}},
p AS {{include:clean_products}},
agg AS (
    SELECT i.product_id, count(DISTINCT i.order_id) AS order_count, count(DISTINCT o.customer_id) AS customer_count,
           count(DISTINCT o.store_id) AS store_count, CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sold,
           sum(i.line_total) AS total_revenue, avg(i.unit_price) AS avg_sold_unit_price,
           avg(i.discount_pct) AS avg_discount_pct, max(i.event_timestamp) AS latest_order_timestamp
    FROM items i LEFT JOIN o ON i.order_id = o.order_id
    GROUP BY i.product_id
)
SELECT a.product_id, p.product_name, p.category, p.sub_category, p.brand, p.supplier_id, p.active_flag,
       a.order_count, a.customer_count, a.store_count, a.total_quantity_sold, a.total_revenue, a.avg_sold_unit_price,
       a.avg_discount_pct, a.latest_order_timestamp,
       CASE WHEN a.total_quantity_sold >= 1000 THEN 'high' WHEN a.total_quantity_sold >= 100 THEN 'medium'
            ELSE 'low' END AS demand_band,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM agg a LEFT JOIN p USING (product_id)
