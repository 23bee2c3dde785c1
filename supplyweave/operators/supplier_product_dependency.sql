-- Each product's exposure to its supplier: sales, supplier details and computed supplier risk, banded.
WITH p AS {{include:clean_products}},
s AS {{include:clean_suppliers}},
items AS {{include:silver_order_items}},
r AS {{include:supplier_risk_score}},
sold AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units_sold, sum(line_total) AS total_revenue,
           count(*) AS order_line_count, max(event_timestamp) AS latest_order_event_timestamp
    FROM items GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category, p.sub_category, p.brand, p.supplier_id, p.active_flag,
       p.unit_price, p.unit_cost, p.gross_margin, p.gross_margin_pct, s.supplier_name,
       s.country AS supplier_country, s.region AS supplier_region, s.supplier_type, s.preferred_supplier_flag,
       sold.total_units_sold, sold.total_revenue, sold.order_line_count, sold.latest_order_event_timestamp,
       r.computed_supplier_risk_score, r.risk_band, r.primary_risk_reason,
       CASE WHEN r.risk_band = 'high' AND sold.total_revenue > 0 THEN 'critical' WHEN r.risk_band = 'high' THEN 'high'
            WHEN r.risk_band = 'medium' THEN 'medium' ELSE 'low' END AS dependency_risk_band,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM p LEFT JOIN s ON p.supplier_id = s.supplier_id
LEFT JOIN sold ON p.product_id = sold.product_id
LEFT JOIN r ON p.supplier_id = r.supplier_id
