-- Shipment nodes: each shipment's latest event (null time oldest, ties to the greatest event id).
WITH d AS {{include:shipment_delay_impact}}
SELECT shipment_id, product_id, shipment_type, shipment_status, carrier, source_type, source_id, destination_type,
       destination_id, quantity, CAST(NULL AS VARCHAR) AS order_id, is_delayed, delay_days, delay_severity,
       impact_band, recommended_action, estimated_shipment_retail_value, estimated_shipment_cost_value,
       CAST(now() AS TIMESTAMP) AS updated_at
FROM d
WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) = 1
