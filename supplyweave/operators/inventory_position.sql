-- Current stock, value and status per latest movement, with location and product details.
WITH m AS {{include:silver_inventory_movements}},
latest AS (
    SELECT * FROM m WHERE event_timestamp IS NOT NULL
    QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY product_id, location_type, location_id)
),
st AS {{include:clean_stores}},
wh AS {{include:clean_warehouses}},
p AS {{include:clean_products}}
SELECT l.product_id, l.location_type, l.location_id, l.movement_type, l.quantity_change, l.stock_on_hand_after,
       l.reserved_stock_after, l.reorder_point, l.safety_stock, l.event_timestamp AS latest_inventory_event_timestamp,
       l.eventhub_enqueued_timestamp,
       coalesce(st.store_name, wh.warehouse_name) AS location_name,
       coalesce(st.country, wh.country) AS location_country,
       coalesce(st.city, wh.city) AS location_city,
       coalesce(st.region, wh.region) AS location_region,
       coalesce(st.store_type, wh.utilization_band) AS location_subtype,
       st.warehouse_id AS serving_warehouse_id,
       p.product_name, p.category, p.sub_category, p.brand, p.supplier_id, p.unit_price, p.unit_cost, p.active_flag,
       l.stock_on_hand_after - l.reserved_stock_after AS available_stock,
       l.stock_on_hand_after * p.unit_cost AS inventory_value_at_cost,
       l.stock_on_hand_after * p.unit_price AS inventory_value_at_retail,
       CASE WHEN l.stock_on_hand_after <= l.safety_stock THEN 'critical'
            WHEN l.stock_on_hand_after <= l.reorder_point THEN 'reorder' ELSE 'healthy' END AS inventory_status,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM latest l
LEFT JOIN st ON l.location_type = 'store' AND l.location_id = st.store_id
LEFT JOIN wh ON l.location_type = 'warehouse' AND l.location_id = wh.warehouse_id
LEFT JOIN p ON l.product_id = p.product_id
