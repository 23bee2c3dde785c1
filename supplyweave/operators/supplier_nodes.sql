-- Supplier nodes: clean suppliers with their computed risk band, score and reason.
WITH s AS {{include:clean_suppliers}},
r AS {{include:supplier_risk_score}}
SELECT s.supplier_id, s.supplier_name, s.country, s.region, s.supplier_type, s.preferred_supplier_flag,
       r.risk_band, r.computed_supplier_risk_score, r.primary_risk_reason, CAST(now() AS TIMESTAMP) AS updated_at
FROM s LEFT JOIN r ON s.supplier_id = r.supplier_id
