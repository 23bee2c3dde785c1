-- Shipment MOVES Product edges from each shipment's latest event, when the product node exists.
WITH sh AS {{include:shipment_nodes}},
p AS {{include:clean_products}}
SELECT shipment_id, product_id, quantity, shipment_status, delay_days, delay_severity, impact_band,
       CAST(now() AS TIMESTAMP) AS updated_at
FROM sh WHERE product_id IN (SELECT product_id FROM p)
