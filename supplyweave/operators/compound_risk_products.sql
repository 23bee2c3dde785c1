-- Products with a high stockout band somewhere and at least one delayed shipment.
WITH p AS {{include:clean_products}},
risk AS {{include:stockout_risk}},
mv AS {{include:moves_edges}},
sh AS {{include:shipment_nodes}},
bands AS (
    SELECT product_id,
           count(*) FILTER (WHERE lower(stockout_risk_band) IN ('high', 'critical')) AS high_stockout_location_count,
           max(CASE WHEN lower(stockout_risk_band) IN ('high', 'critical') THEN 3
                    WHEN lower(stockout_risk_band) = 'medium' THEN 2 WHEN lower(stockout_risk_band) = 'low' THEN 1 END) AS sev
    FROM risk GROUP BY product_id
),
delayed AS (
    SELECT mv.product_id, count(DISTINCT mv.shipment_id) AS delayed_shipment_count
    FROM mv JOIN sh ON mv.shipment_id = sh.shipment_id WHERE sh.is_delayed GROUP BY mv.product_id
)
SELECT p.product_id, p.product_name, b.high_stockout_location_count, d.delayed_shipment_count
FROM p JOIN bands b ON p.product_id = b.product_id JOIN delayed d ON p.product_id = d.product_id
WHERE b.sev = 3
