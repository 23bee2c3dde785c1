-- Silver supplier performance: parsed monthly observations, first arrival per event id, twelve rules, hash.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM performance_events
), parsed AS (
    SELECT
        {{jtext:$.event_id}} AS event_id, {{jtext:$.event_type}} AS event_type,
        {{jtext:$.event_version}} AS event_version, {{iso_ts:{{jtext:$.event_timestamp}}}} AS event_timestamp,
        {{jtext:$.source_system}} AS source_system, {{jtext:$.correlation_id}} AS correlation_id,
        {{jtext:$.payload.performance_id}} AS performance_id, {{jtext:$.payload.supplier_id}} AS supplier_id,
        {{jtext:$.payload.product_id}} AS product_id, {{jtext:$.payload.performance_month}} AS performance_month,
        {{jdbl:$.payload.on_time_delivery_rate}} AS on_time_delivery_rate, {{jdbl:$.payload.defect_rate}} AS defect_rate,
        {{jdbl:$.payload.avg_delay_days}} AS avg_delay_days, {{jint:$.payload.fulfilled_quantity}} AS fulfilled_quantity,
        {{jint:$.payload.rejected_quantity}} AS rejected_quantity, {{jdbl:$.payload.risk_score}} AS risk_score,
        topic AS eventhub_name, "partition" AS eventhub_partition, "offset" AS eventhub_offset,
        CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS eventhub_enqueued_timestamp,
        "timestamp" AS arrival
    FROM rec
), firsts AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, eventhub_partition, eventhub_offset) = 1
)
SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id, performance_id,
       supplier_id, product_id, performance_month, on_time_delivery_rate, defect_rate, avg_delay_days,
       fulfilled_quantity, rejected_quantity, risk_score, eventhub_name, eventhub_partition, eventhub_offset,
       eventhub_enqueued_timestamp, CAST(now() AS TIMESTAMP) AS bronze_ingestion_timestamp,
       sha256(concat_ws('||', event_id, performance_id, supplier_id, product_id, performance_month))
           AS supplier_performance_record_hash,
       CAST(now() AS TIMESTAMP) AS _silver_processed_at
FROM firsts
WHERE event_id IS NOT NULL AND performance_id IS NOT NULL AND supplier_id IS NOT NULL AND product_id IS NOT NULL
  AND coalesce(event_type = 'supplier_performance', false)
  AND coalesce(regexp_matches(performance_month, '^[0-9]{4}-[0-9]{2}$'), false)
  AND coalesce(NOT isnan(on_time_delivery_rate) AND on_time_delivery_rate BETWEEN 0 AND 1, false)
  AND coalesce(NOT isnan(defect_rate) AND defect_rate BETWEEN 0 AND 1, false)
  AND coalesce(NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 1, false)
  AND coalesce(avg_delay_days >= 0, false) AND coalesce(fulfilled_quantity >= 0, false)
  AND coalesce(rejected_quantity >= 0, false)
