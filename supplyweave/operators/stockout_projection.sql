-- Run-out date per product and location at the pace of the 90 days before 2026-07-01, less the supplier's lead time.
WITH m AS {{include:silver_inventory_movements}}, p AS {{include:clean_products}}, s AS {{include:clean_suppliers}},
past AS (SELECT * FROM m WHERE event_timestamp < TIMESTAMP '2026-07-01'),
newest AS (
    SELECT *, stock_on_hand_after::BIGINT - reserved_stock_after AS available_stock FROM past
    QUALIFY row_number() OVER (
        PARTITION BY product_id, location_type, location_id ORDER BY event_timestamp DESC, event_id DESC) = 1
), flow AS (
    SELECT product_id, location_type, location_id, -sum(quantity_change) AS outflow FROM past
    WHERE quantity_change < 0 AND event_timestamp >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY GROUP BY ALL
), cover AS (
    SELECT product_id, location_type, location_id, available_stock,
        CAST(coalesce(outflow, 0) AS BIGINT) AS recent_outflow,
        CASE WHEN available_stock <= 0 THEN 0
             WHEN outflow > 0 THEN available_stock * 90 // CAST(outflow AS BIGINT) END AS days_of_cover
    FROM newest LEFT JOIN flow USING (product_id, location_type, location_id)
), dated AS (
    SELECT *, CASE WHEN days_of_cover <= DATE '9999-12-31' - DATE '2026-07-01'
                   THEN DATE '2026-07-01' + CAST(days_of_cover AS INTEGER) END AS stockout_date
    FROM cover
)
SELECT dated.*, stockout_date - s.lead_time_days AS order_by_date
FROM dated LEFT JOIN p USING (product_id) LEFT JOIN s ON p.supplier_id = s.supplier_id
