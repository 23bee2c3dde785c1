-- Health score, band and main reason per clean product.
WITH p AS {{include:clean_products}},
pos AS {{include:inventory_position}},
risk AS {{include:stockout_risk}},
delays AS {{include:shipment_delay_impact}},
demand AS {{include:product_demand_summary}},
stock AS (SELECT product_id, CAST(sum(stock_on_hand_after) AS BIGINT) AS total_stock_on_hand,
                 CAST(sum(available_stock) AS BIGINT) AS total_available_stock FROM pos GROUP BY product_id),
rk AS (SELECT product_id, count(*) FILTER (WHERE stockout_risk_band = 'high') AS high_stockout_location_count,
              count(*) FILTER (WHERE stockout_risk_band = 'medium') AS medium_stockout_location_count
       FROM risk GROUP BY product_id),
dl AS (SELECT product_id, count(*) FILTER (WHERE is_delayed) AS delayed_shipment_count,
              count(*) FILTER (WHERE impact_band IN ('critical', 'high')) AS high_impact_delay_count
       FROM delays GROUP BY product_id),
j AS (
    SELECT 'product' AS entity_type, p.product_id AS entity_id, p.product_name AS entity_name,
           p.category AS entity_category, p.supplier_id AS related_entity_id, p.active_flag AS is_active,
           stock.total_stock_on_hand, stock.total_available_stock, rk.high_stockout_location_count,
           rk.medium_stockout_location_count, dl.delayed_shipment_count, dl.high_impact_delay_count,
           demand.total_quantity_sold, demand.total_revenue, demand.demand_band,
           CAST(CASE WHEN rk.high_stockout_location_count > 0 THEN 40 WHEN dl.high_impact_delay_count > 0 THEN 50
                     WHEN rk.medium_stockout_location_count > 0 THEN 70 ELSE 90 END AS INTEGER) AS health_score,
           CASE WHEN rk.high_stockout_location_count > 0 THEN 'stockout_risk'
                WHEN dl.high_impact_delay_count > 0 THEN 'shipment_delay'
                WHEN rk.medium_stockout_location_count > 0 THEN 'reorder_risk' ELSE 'healthy' END AS main_risk_reason
    FROM p LEFT JOIN stock USING (product_id) LEFT JOIN rk USING (product_id) LEFT JOIN dl USING (product_id)
    LEFT JOIN demand ON p.product_id = demand.product_id
)
SELECT entity_type, entity_id, entity_name, entity_category, related_entity_id, is_active, total_stock_on_hand,
       total_available_stock, high_stockout_location_count, medium_stockout_location_count, delayed_shipment_count,
       high_impact_delay_count, total_quantity_sold, total_revenue, demand_band, health_score,
       CASE WHEN health_score < 50 THEN 'high' WHEN health_score < 75 THEN 'medium' ELSE 'low' END AS risk_band,
       main_risk_reason, CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM j
