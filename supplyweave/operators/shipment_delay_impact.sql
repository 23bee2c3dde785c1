-- Value, delay severity, impact band and action per shipment event, with endpoint, product and supplier context.
WITH sh AS {{include:silver_shipments}},
p AS {{include:clean_products}},
s AS {{include:clean_suppliers}},
st AS {{include:clean_stores}},
wh AS {{include:clean_warehouses}},
r AS {{include:supplier_risk_score}},
loc AS (
    SELECT 'store' AS ltype, store_id AS lid, store_name AS lname, country AS lcountry, city AS lcity, region AS lregion FROM st
    UNION ALL
    SELECT 'warehouse', warehouse_id, warehouse_name, country, city, region FROM wh
),
j AS (
    SELECT sh.*, src.lname AS source_name, src.lcountry AS source_country, src.lcity AS source_city,
           src.lregion AS source_region, dst.lname AS destination_name, dst.lcountry AS destination_country,
           dst.lcity AS destination_city, dst.lregion AS destination_region,
           p.product_name, p.category, p.sub_category, p.brand, p.unit_price, p.unit_cost, p.supplier_id,
           s.supplier_name, s.country AS supplier_country, s.region AS supplier_region,
           s.supplier_risk_band AS master_supplier_risk_band, r.computed_supplier_risk_score,
           r.risk_band AS computed_supplier_risk_band, r.primary_risk_reason,
           sh.quantity * p.unit_price AS estimated_shipment_retail_value,
           sh.quantity * p.unit_cost AS estimated_shipment_cost_value
    FROM sh
    LEFT JOIN loc src ON sh.source_type = src.ltype AND sh.source_id = src.lid
    LEFT JOIN loc dst ON sh.destination_type = dst.ltype AND sh.destination_id = dst.lid
    LEFT JOIN p ON sh.product_id = p.product_id
    LEFT JOIN s ON p.supplier_id = s.supplier_id
    LEFT JOIN r ON p.supplier_id = r.supplier_id
)
SELECT event_id, shipment_id, shipment_type, source_type, source_id, destination_type, destination_id, product_id,
       quantity, shipment_date, expected_delivery_date, actual_delivery_date, shipment_status, carrier, delay_days,
       event_timestamp, source_name, source_country, source_city, source_region, destination_name,
       destination_country, destination_city, destination_region, product_name, category, sub_category, brand,
       unit_price, unit_cost, supplier_id, supplier_name, supplier_country, supplier_region,
       master_supplier_risk_band, computed_supplier_risk_score, computed_supplier_risk_band, primary_risk_reason,
       estimated_shipment_retail_value, estimated_shipment_cost_value,
       coalesce(shipment_status = 'delayed', false) OR coalesce(delay_days > 0, false) AS is_delayed,
       CASE WHEN delay_days >= 7 THEN 'severe' WHEN delay_days >= 3 THEN 'moderate' WHEN delay_days > 0 THEN 'minor'
            ELSE 'none' END AS delay_severity,
       CASE WHEN delay_days >= 7 AND estimated_shipment_retail_value >= 50000 THEN 'critical'
            WHEN delay_days >= 7 THEN 'high' WHEN delay_days >= 3 THEN 'medium' WHEN delay_days > 0 THEN 'low'
            ELSE 'none' END AS impact_band,
       CASE WHEN delay_days >= 7 AND estimated_shipment_retail_value >= 50000 THEN 'escalate_supplier_and_carrier'
            WHEN delay_days >= 7 THEN 'expedite_or_reroute' WHEN delay_days >= 3 THEN 'monitor_and_update_eta'
            WHEN delay_days > 0 THEN 'monitor' ELSE 'none' END AS recommended_action,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM j
