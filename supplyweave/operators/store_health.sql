-- Health score and band per clean store from its replenishment rows (sales totals counted once per row).
WITH st AS {{include:clean_stores}},
rep AS {{include:store_replenishment}},
agg AS (
    SELECT store_id, CAST(sum(stock_on_hand_after) AS BIGINT) AS total_stock_on_hand,
           CAST(sum(available_stock) AS BIGINT) AS total_available_stock,
           count(*) FILTER (WHERE replenishment_priority = 'urgent') AS high_stockout_location_count,
           count(*) FILTER (WHERE replenishment_priority = 'planned') AS medium_stockout_location_count,
           count(*) FILTER (WHERE replenishment_priority = 'monitor_delay') AS delayed_shipment_count,
           count(*) FILTER (WHERE high_impact_inbound_delay_count > 0) AS high_impact_inbound_delay_count,
           sum(store_total_revenue) AS total_revenue, CAST(sum(store_total_items_sold) AS BIGINT) AS total_quantity_sold
    FROM rep GROUP BY store_id
),
j AS (
    SELECT st.store_id, st.store_name, st.store_type, st.warehouse_id, agg.*,
           CAST(CASE WHEN agg.high_stockout_location_count > 0 THEN 40 WHEN agg.high_impact_inbound_delay_count > 0 THEN 55
                     WHEN agg.medium_stockout_location_count > 0 THEN 70 ELSE 90 END AS INTEGER) AS health_score,
           CASE WHEN agg.high_stockout_location_count > 0 THEN 'urgent_replenishment_required'
                WHEN agg.high_impact_inbound_delay_count > 0 THEN 'inbound_shipment_delay'
                WHEN agg.medium_stockout_location_count > 0 THEN 'planned_replenishment_required'
                ELSE 'healthy' END AS main_risk_reason
    FROM st LEFT JOIN agg ON st.store_id = agg.store_id
)
SELECT 'store' AS entity_type, j.store_id AS entity_id, store_name AS entity_name, store_type AS entity_category,
       warehouse_id AS related_entity_id, true AS is_active, total_stock_on_hand, total_available_stock,
       high_stockout_location_count, medium_stockout_location_count, delayed_shipment_count,
       CAST(NULL AS BIGINT) AS high_impact_delay_count, total_quantity_sold, total_revenue,
       CAST(NULL AS VARCHAR) AS demand_band, health_score,
       CASE WHEN health_score < 50 THEN 'high' WHEN health_score < 75 THEN 'medium' ELSE 'low' END AS risk_band,
       main_risk_reason, CAST(now() AS TIMESTAMP) AS gold_updated_at, high_impact_inbound_delay_count
FROM j
