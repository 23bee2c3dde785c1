-- Supplier SUPPLIES Product edges: dependency rows whose supplier and product nodes both exist.
WITH dep AS {{include:supplier_product_dependency}},
s AS {{include:clean_suppliers}},
p AS {{include:clean_products}}
SELECT supplier_id, product_id, dependency_risk_band, total_units_sold, total_revenue, primary_risk_reason,
       CAST(now() AS TIMESTAMP) AS updated_at
FROM dep
WHERE supplier_id IN (SELECT supplier_id FROM s) AND product_id IN (SELECT product_id FROM p)
