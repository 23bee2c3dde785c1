-- Health score and band per clean supplier from its computed risk and the delays of its products' shipments.
WITH s AS {{include:clean_suppliers}},
r AS {{include:supplier_risk_score}},
delays AS {{include:shipment_delay_impact}},
dl AS (SELECT supplier_id, count(*) FILTER (WHERE is_delayed) AS delayed_shipment_count,
              count(*) FILTER (WHERE impact_band IN ('critical', 'high')) AS high_impact_delay_count
       FROM delays GROUP BY supplier_id)
SELECT 'supplier' AS entity_type, s.supplier_id AS entity_id, s.supplier_name AS entity_name,
       s.supplier_type AS entity_category, CAST(NULL AS VARCHAR) AS related_entity_id, true AS is_active,
       CAST(NULL AS BIGINT) AS total_stock_on_hand, CAST(NULL AS BIGINT) AS total_available_stock,
       CAST(NULL AS BIGINT) AS high_stockout_location_count, CAST(NULL AS BIGINT) AS medium_stockout_location_count,
       dl.delayed_shipment_count, dl.high_impact_delay_count, CAST(NULL AS BIGINT) AS total_quantity_sold,
       r.total_revenue, CAST(NULL AS VARCHAR) AS demand_band,
       CAST(CASE WHEN r.risk_band = 'high' THEN 35 WHEN r.risk_band = 'medium' THEN 65 ELSE 90 END AS INTEGER) AS health_score,
       coalesce(r.risk_band, 'low') AS risk_band, coalesce(r.primary_risk_reason, 'healthy') AS main_risk_reason,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM s LEFT JOIN r ON s.supplier_id = r.supplier_id LEFT JOIN dl ON s.supplier_id = dl.supplier_id
