-- Clean stores: valid rows with a size band, one row per id.
WITH typed AS (
    SELECT
        trim(store_id, ' ') AS store_id,
        trim(store_name, ' ') AS store_name,
        trim(country, ' ') AS country,
        trim(city, ' ') AS city,
        trim(region, ' ') AS region,
        lower(trim(store_type, ' ')) AS store_type,
        TRY_CAST(size_sq_m AS INTEGER) AS size_sq_m,
        trim(warehouse_id, ' ') AS warehouse_id,
        {{iso_ts:created_at}} AS created_at,
        {{iso_ts:updated_at}} AS updated_at
    FROM store_master
)
SELECT *,
    CASE WHEN size_sq_m >= 10000 THEN 'large' WHEN size_sq_m >= 3000 THEN 'medium' ELSE 'small' END
        AS store_size_band
FROM typed
WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND warehouse_id IS NOT NULL AND size_sq_m > 0
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY updated_at DESC NULLS LAST, store_name DESC NULLS LAST, country DESC NULLS LAST,
             city DESC NULLS LAST, region DESC NULLS LAST, store_type DESC NULLS LAST,
             CAST(size_sq_m AS VARCHAR) DESC NULLS LAST, warehouse_id DESC NULLS LAST
) = 1
