-- Clean suppliers: trimmed, typed, valid rows only, one row per id (latest update, then greatest text).
WITH typed AS (
    SELECT
        trim(supplier_id, ' ') AS supplier_id,
        trim(supplier_name, ' ') AS supplier_name,
        trim(country, ' ') AS country,
        trim(region, ' ') AS region,
        lower(trim(supplier_type, ' ')) AS supplier_type,
        TRY_CAST(lead_time_days AS INTEGER) AS lead_time_days,
        reliability_score,
        quality_score,
        contract_start_date,
        contract_end_date,
        preferred_supplier_flag,
        {{iso_ts:created_at}} AS created_at,
        {{iso_ts:updated_at}} AS updated_at
    FROM supplier_master
)
SELECT *,
    CASE WHEN reliability_score < 0.80 THEN 'high' WHEN reliability_score < 0.90 THEN 'medium' ELSE 'low' END
        AS supplier_risk_band
FROM typed
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL AND lead_time_days >= 0
  AND NOT isnan(reliability_score) AND reliability_score BETWEEN 0 AND 1
  AND NOT isnan(quality_score) AND quality_score BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY supplier_id
    ORDER BY updated_at DESC NULLS LAST, supplier_name DESC NULLS LAST, country DESC NULLS LAST,
             region DESC NULLS LAST, supplier_type DESC NULLS LAST, CAST(lead_time_days AS VARCHAR) DESC NULLS LAST,
             CAST(reliability_score AS VARCHAR) DESC NULLS LAST, CAST(quality_score AS VARCHAR) DESC NULLS LAST
) = 1
