-- Clean customers: rows with id, name and signup date, loyalty rank, one row per id.
WITH typed AS (
    SELECT
        trim(customer_id, ' ') AS customer_id,
        trim(customer_name, ' ') AS customer_name,
        trim(country, ' ') AS country,
        trim(city, ' ') AS city,
        lower(trim(customer_segment, ' ')) AS customer_segment,
        lower(trim(loyalty_tier, ' ')) AS loyalty_tier,
        signup_date,
        {{iso_ts:created_at}} AS created_at,
        {{iso_ts:updated_at}} AS updated_at
    FROM customer_master
)
SELECT *,
    CAST(CASE loyalty_tier WHEN 'bronze' THEN 1 WHEN 'silver' THEN 2 WHEN 'gold' THEN 3 WHEN 'platinum' THEN 4
         ELSE 0 END AS INTEGER) AS loyalty_rank
FROM typed
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND signup_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, country DESC NULLS LAST,
             city DESC NULLS LAST, customer_segment DESC NULLS LAST, loyalty_tier DESC NULLS LAST,
             CAST(signup_date AS VARCHAR) DESC NULLS LAST
) = 1
