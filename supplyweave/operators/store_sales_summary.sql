-- Sales per store and channel: headers joined to lines on order id, then to the store.
WITH o AS {{include:silver_orders}},
items AS {{include:silver_order_items}},
st AS {{include:clean_stores}},
agg AS (
    SELECT o.store_id, o.order_channel, count(DISTINCT o.order_id) AS order_count,
           count(DISTINCT o.customer_id) AS customer_count, count(DISTINCT i.product_id) AS distinct_product_count,
           CAST(sum(i.quantity) AS BIGINT) AS total_items_sold, sum(i.line_total) AS total_revenue,
           avg(o.order_total) AS avg_order_value, max(o.event_timestamp) AS latest_order_timestamp
    FROM o LEFT JOIN items i ON o.order_id = i.order_id
    GROUP BY o.store_id, o.order_channel
)
SELECT a.store_id, a.order_channel, st.store_name, st.country, st.city, st.region, st.store_type,
       st.store_size_band, st.warehouse_id, a.order_count, a.customer_count, a.distinct_product_count,
       a.total_items_sold, a.total_revenue, a.avg_order_value, a.latest_order_timestamp,
       CASE WHEN a.total_revenue >= 500000 THEN 'high' WHEN a.total_revenue >= 100000 THEN 'medium'
            ELSE 'low' END AS store_performance_band,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM agg a LEFT JOIN st USING (store_id)
