-- Delayed shipments of high-demand products.
WITH mv AS {{include:moves_edges}},
sh AS {{include:shipment_nodes}},
d AS {{include:product_demand_summary}},
p AS {{include:clean_products}}
SELECT mv.shipment_id, mv.product_id, sh.delay_days, sh.impact_band, d.total_quantity_sold
FROM mv JOIN sh ON mv.shipment_id = sh.shipment_id
JOIN p ON mv.product_id = p.product_id
LEFT JOIN d ON mv.product_id = d.product_id
WHERE sh.is_delayed AND d.demand_band = 'high'
