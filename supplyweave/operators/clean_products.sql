-- Clean products: valid rows with margins, one row per id (latest update, then greatest text).
WITH typed AS (
    SELECT
        trim(product_id, ' ') AS product_id,
        trim(product_name, ' ') AS product_name,
        trim(category, ' ') AS category,
        trim(sub_category, ' ') AS sub_category,
        trim(brand, ' ') AS brand,
        unit_price, unit_cost,
        trim(supplier_id, ' ') AS supplier_id,
        weight_kg, volume_m3, active_flag,
        {{iso_ts:created_at}} AS created_at,
        {{iso_ts:updated_at}} AS updated_at
    FROM product_master
)
SELECT *,
    unit_price - unit_cost AS gross_margin,
    CASE WHEN unit_price > 0 THEN (unit_price - unit_cost) / unit_price ELSE 0.0 END AS gross_margin_pct
FROM typed
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND supplier_id IS NOT NULL
  AND (isnan(unit_price) OR unit_price >= 0) AND (isnan(unit_cost) OR unit_cost >= 0)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
             sub_category DESC NULLS LAST, brand DESC NULLS LAST, CAST(unit_price AS VARCHAR) DESC NULLS LAST,
             CAST(unit_cost AS VARCHAR) DESC NULLS LAST, supplier_id DESC NULLS LAST
) = 1
