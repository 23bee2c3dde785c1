-- Replenishment priority and serving-warehouse action per store stock position.
WITH pos AS {{include:inventory_position}},
risk AS {{include:stockout_risk}},
st AS {{include:clean_stores}},
wh AS {{include:clean_warehouses}},
sales AS {{include:store_sales_summary}},
delays AS {{include:shipment_delay_impact}},
store_totals AS (
    SELECT store_id, sum(total_revenue) AS store_total_revenue, CAST(sum(total_items_sold) AS BIGINT) AS store_total_items_sold,
           CAST(sum(order_count) AS BIGINT) AS store_order_count, max(latest_order_timestamp) AS store_latest_order_timestamp
    FROM sales GROUP BY store_id
),
inbound AS (
    SELECT destination_id AS store_id, product_id, count(*) AS inbound_shipment_count,
           count(*) FILTER (WHERE is_delayed) AS delayed_inbound_shipment_count,
           count(*) FILTER (WHERE impact_band IN ('critical', 'high')) AS high_impact_inbound_delay_count,
           max(event_timestamp) AS latest_inbound_shipment_event_timestamp
    FROM delays WHERE destination_type = 'store' GROUP BY destination_id, product_id
),
j AS (
    SELECT p.location_id AS store_id, p.product_id, st.store_name, st.country AS store_country, st.city AS store_city,
           st.region AS store_region, st.store_type, st.store_size_band, st.warehouse_id AS serving_warehouse_id,
           wh.warehouse_name AS serving_warehouse_name, wh.country AS warehouse_country, wh.city AS warehouse_city,
           wh.region AS warehouse_region, wh.capacity_units AS warehouse_capacity_units,
           wh.current_utilization_pct AS warehouse_utilization_pct, wh.utilization_band AS warehouse_utilization_band,
           p.product_name, p.category, p.sub_category, p.brand, p.supplier_id, p.stock_on_hand_after,
           p.reserved_stock_after, p.available_stock, p.reorder_point, p.safety_stock, p.inventory_status,
           p.inventory_value_at_cost, p.inventory_value_at_retail, p.latest_inventory_event_timestamp,
           r.stockout_risk_band, r.recommended_action AS stockout_recommended_action, r.replenishment_gap,
           r.movement_event_count, r.total_outflow_quantity, r.total_inflow_quantity, r.last_movement_timestamp,
           t.store_total_revenue, t.store_total_items_sold, t.store_order_count, t.store_latest_order_timestamp,
           i.inbound_shipment_count, i.delayed_inbound_shipment_count, i.high_impact_inbound_delay_count,
           i.latest_inbound_shipment_event_timestamp
    FROM pos p
    JOIN risk r ON r.location_type = 'store' AND r.location_id = p.location_id AND r.product_id = p.product_id
    LEFT JOIN st ON p.location_id = st.store_id
    LEFT JOIN wh ON st.warehouse_id = wh.warehouse_id
    LEFT JOIN store_totals t ON p.location_id = t.store_id
    LEFT JOIN inbound i ON p.location_id = i.store_id AND p.product_id = i.product_id
    WHERE p.location_type = 'store'
),
pr AS (
    SELECT *, CASE WHEN stockout_risk_band = 'high' THEN 'urgent' WHEN stockout_risk_band = 'medium' THEN 'planned'
                   WHEN high_impact_inbound_delay_count > 0 THEN 'monitor_delay' ELSE 'normal' END AS replenishment_priority
    FROM j
)
SELECT *,
       CASE WHEN replenishment_priority = 'urgent' AND warehouse_utilization_band = 'high'
                 THEN 'rebalance_or_expedite_from_alternate_warehouse'
            WHEN replenishment_priority = 'urgent' THEN 'replenish_from_serving_warehouse'
            WHEN replenishment_priority = 'planned' THEN 'schedule_replenishment'
            WHEN replenishment_priority = 'monitor_delay' THEN 'track_inbound_shipment' ELSE 'no_action' END
           AS warehouse_action,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM pr
