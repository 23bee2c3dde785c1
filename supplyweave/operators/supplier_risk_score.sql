-- Weighted supplier risk per supplier with performance events, with master data and sales.
WITH perf AS {{include:silver_supplier_performance}},
s AS {{include:clean_suppliers}},
p AS {{include:clean_products}},
items AS {{include:silver_order_items}},
agg AS (
    SELECT supplier_id,
           avg(on_time_delivery_rate) AS avg_on_time_delivery_rate, avg(defect_rate) AS avg_defect_rate,
           avg(avg_delay_days) AS avg_delay_days, avg(risk_score) AS avg_source_risk_score,
           CAST(sum(fulfilled_quantity) AS BIGINT) AS total_fulfilled_quantity,
           CAST(sum(rejected_quantity) AS BIGINT) AS total_rejected_quantity,
           count(*) AS performance_observation_count, max(event_timestamp) AS latest_performance_event_timestamp
    FROM perf GROUP BY supplier_id
),
pc AS (SELECT supplier_id, count(*) AS product_count FROM p GROUP BY supplier_id),
sales AS (
    SELECT p.supplier_id, CAST(sum(i.quantity) AS BIGINT) AS total_units_sold, sum(i.line_total) AS total_revenue,
           count(*) AS order_line_count
    FROM items i JOIN p ON i.product_id = p.product_id GROUP BY p.supplier_id
),
scored AS (
    SELECT a.*, s.supplier_name, s.country, s.region, s.supplier_type, s.lead_time_days, s.reliability_score,
           s.quality_score, s.preferred_supplier_flag, s.supplier_risk_band, pc.product_count,
           sales.total_units_sold, sales.total_revenue, sales.order_line_count,
           0.30 * (1 - a.avg_on_time_delivery_rate) + 0.25 * a.avg_defect_rate
             + 0.20 * (CASE WHEN a.avg_delay_days / 15.0 > 1 THEN 1.0 ELSE a.avg_delay_days / 15.0 END)
             + 0.15 * (1 - s.reliability_score) + 0.10 * (1 - s.quality_score) AS computed_supplier_risk_score
    FROM agg a LEFT JOIN s USING (supplier_id) LEFT JOIN pc USING (supplier_id) LEFT JOIN sales USING (supplier_id)
)
SELECT *,
       CASE WHEN computed_supplier_risk_score >= 0.60 THEN 'high'
            WHEN computed_supplier_risk_score >= 0.30 THEN 'medium' ELSE 'low' END AS risk_band,
       CASE WHEN avg_on_time_delivery_rate < 0.80 THEN 'poor_on_time_delivery'
            WHEN avg_defect_rate > 0.05 THEN 'high_defect_rate'
            WHEN avg_delay_days > 5 THEN 'high_average_delay'
            WHEN reliability_score < 0.80 THEN 'low_supplier_reliability'
            WHEN quality_score < 0.80 THEN 'low_quality_score' ELSE 'healthy' END AS primary_risk_reason,
       CAST(now() AS TIMESTAMP) AS gold_updated_at
FROM scored
