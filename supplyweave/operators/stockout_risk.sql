-- Stockout band, action, gap and full-history flows per position row.
WITH pos AS {{include:inventory_position}},
m AS {{include:silver_inventory_movements}},
flows AS (
    SELECT product_id, location_type, location_id,
           count(*) AS movement_event_count,
           CAST(sum(CASE WHEN quantity_change < 0 THEN -quantity_change ELSE 0 END) AS BIGINT) AS total_outflow_quantity,
           CAST(sum(CASE WHEN quantity_change > 0 THEN quantity_change ELSE 0 END) AS BIGINT) AS total_inflow_quantity,
           avg(quantity_change) AS avg_quantity_change,
           max(event_timestamp) AS last_movement_timestamp
    FROM m GROUP BY ALL
),
banded AS (
    SELECT pos.*, f.movement_event_count, f.total_outflow_quantity, f.total_inflow_quantity, f.avg_quantity_change,
           f.last_movement_timestamp,
           CASE WHEN pos.stock_on_hand_after <= pos.safety_stock THEN 'high'
                WHEN pos.stock_on_hand_after <= pos.reorder_point THEN 'medium' ELSE 'low' END AS stockout_risk_band
    FROM pos LEFT JOIN flows f USING (product_id, location_type, location_id)
)
SELECT product_id, location_type, location_id, product_name, category, sub_category, brand, supplier_id,
       location_name, location_country, location_city, location_region, stock_on_hand_after, reserved_stock_after,
       available_stock, reorder_point, safety_stock, inventory_status, movement_event_count, total_outflow_quantity,
       total_inflow_quantity, avg_quantity_change, last_movement_timestamp, stockout_risk_band,
       CASE stockout_risk_band WHEN 'high' THEN 'urgent_replenishment' WHEN 'medium' THEN 'plan_replenishment'
            ELSE 'monitor' END AS recommended_action,
       CAST(CASE WHEN stock_on_hand_after < reorder_point THEN reorder_point - stock_on_hand_after ELSE 0 END AS INTEGER)
           AS replenishment_gap,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM banded
