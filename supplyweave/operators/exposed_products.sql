-- High-demand products whose supplier has a high risk band.
WITH e AS {{include:supplies_edges}},
sn AS {{include:supplier_nodes}},
p AS {{include:clean_products}},
d AS {{include:product_demand_summary}}
SELECT e.product_id, p.product_name, e.supplier_id, sn.supplier_name, d.total_revenue
FROM e JOIN sn ON e.supplier_id = sn.supplier_id JOIN p ON e.product_id = p.product_id
LEFT JOIN d ON e.product_id = d.product_id
WHERE d.demand_band = 'high' AND sn.risk_band = 'high'
