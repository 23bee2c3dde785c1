-- Top supplier-product pairs where the supplier band or the dependency band is severe, by edge revenue.
WITH sn AS {{include:supplier_nodes}},
dep AS {{include:supplier_product_dependency}},
p AS {{include:clean_products}},
edges AS (
    SELECT d.supplier_id, d.product_id, d.dependency_risk_band, d.total_revenue, d.primary_risk_reason
    FROM dep d
    WHERE d.supplier_id IS NOT NULL AND d.product_id IS NOT NULL
      AND d.supplier_id IN (SELECT supplier_id FROM sn) AND d.product_id IN (SELECT product_id FROM p)
)
SELECT e.supplier_id, sn.supplier_name, sn.risk_band AS supplier_risk_band, e.product_id, p.product_name,
       p.category AS product_category, e.dependency_risk_band, e.total_revenue, e.primary_risk_reason
FROM edges e JOIN sn ON e.supplier_id = sn.supplier_id JOIN p ON e.product_id = p.product_id
WHERE lower(coalesce(sn.risk_band, '')) IN ('high', 'critical') OR lower(coalesce(e.dependency_risk_band, '')) IN ('high', 'critical')
ORDER BY e.total_revenue DESC NULLS FIRST, e.supplier_id, e.product_id
LIMIT 20
