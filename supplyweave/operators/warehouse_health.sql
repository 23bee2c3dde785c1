-- Health score and band per clean warehouse from the replenishment rows of the stores it serves.
WITH wh AS {{include:clean_warehouses}},
rep AS {{include:store_replenishment}},
agg AS (
    SELECT serving_warehouse_id AS warehouse_id, CAST(sum(stock_on_hand_after) AS BIGINT) AS total_stock_on_hand,
           CAST(sum(available_stock) AS BIGINT) AS total_available_stock,
           count(*) FILTER (WHERE replenishment_priority = 'urgent') AS high_stockout_location_count,
           count(*) FILTER (WHERE replenishment_priority = 'planned') AS medium_stockout_location_count,
           count(*) FILTER (WHERE high_impact_inbound_delay_count > 0) AS delayed_shipment_count,
           count(*) FILTER (WHERE warehouse_action = 'rebalance_or_expedite_from_alternate_warehouse') AS high_impact_delay_count
    FROM rep GROUP BY serving_warehouse_id
),
j AS (
    SELECT wh.warehouse_id, wh.warehouse_name, wh.utilization_band, agg.total_stock_on_hand, agg.total_available_stock,
           agg.high_stockout_location_count, agg.medium_stockout_location_count, agg.delayed_shipment_count,
           agg.high_impact_delay_count,
           CAST(CASE WHEN agg.high_impact_delay_count > 0 THEN 45 WHEN agg.high_stockout_location_count > 0 THEN 55
                     WHEN agg.medium_stockout_location_count > 0 THEN 75 ELSE 90 END AS INTEGER) AS health_score,
           CASE WHEN agg.high_impact_delay_count > 0 THEN 'warehouse_capacity_pressure'
                WHEN agg.high_stockout_location_count > 0 THEN 'served_store_urgent_replenishment'
                WHEN agg.medium_stockout_location_count > 0 THEN 'served_store_planned_replenishment'
                ELSE 'healthy' END AS main_risk_reason
    FROM wh LEFT JOIN agg ON wh.warehouse_id = agg.warehouse_id
)
SELECT 'warehouse' AS entity_type, warehouse_id AS entity_id, warehouse_name AS entity_name,
       utilization_band AS entity_category, CAST(NULL AS VARCHAR) AS related_entity_id, true AS is_active,
       total_stock_on_hand, total_available_stock, high_stockout_location_count, medium_stockout_location_count,
       delayed_shipment_count, high_impact_delay_count, CAST(NULL AS BIGINT) AS total_quantity_sold,
       CAST(NULL AS DOUBLE) AS total_revenue, CAST(NULL AS VARCHAR) AS demand_band, health_score,
       CASE WHEN health_score < 60 THEN 'high' WHEN health_score < 80 THEN 'medium' ELSE 'low' END AS risk_band,
       main_risk_reason, CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM j
