-- Clean warehouses: valid rows with a utilisation band, one row per id.
WITH typed AS (
    SELECT
        trim(warehouse_id, ' ') AS warehouse_id,
        trim(warehouse_name, ' ') AS warehouse_name,
        trim(country, ' ') AS country,
        trim(city, ' ') AS city,
        trim(region, ' ') AS region,
        TRY_CAST(capacity_units AS INTEGER) AS capacity_units,
        current_utilization_pct,
        {{iso_ts:created_at}} AS created_at,
        {{iso_ts:updated_at}} AS updated_at
    FROM warehouse_master
)
SELECT *,
    CASE WHEN current_utilization_pct >= 0.85 THEN 'high' WHEN current_utilization_pct >= 0.60 THEN 'medium'
         ELSE 'low' END AS utilization_band
FROM typed
WHERE warehouse_id IS NOT NULL AND warehouse_name IS NOT NULL AND capacity_units > 0
  AND NOT isnan(current_utilization_pct) AND current_utilization_pct BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id
    ORDER BY updated_at DESC NULLS LAST, warehouse_name DESC NULLS LAST, country DESC NULLS LAST,
             city DESC NULLS LAST, region DESC NULLS LAST, CAST(capacity_units AS VARCHAR) DESC NULLS LAST
) = 1
