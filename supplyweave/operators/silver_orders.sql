-- Silver orders: parsed headers, first arrival per event id, six drop rules, record hash.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM order_events
), parsed AS (
    SELECT
        {{jtext:$.event_id}} AS event_id, {{jtext:$.event_type}} AS event_type,
        {{jtext:$.event_version}} AS event_version, {{iso_ts:{{jtext:$.event_timestamp}}}} AS event_timestamp,
        {{jtext:$.source_system}} AS source_system, {{jtext:$.correlation_id}} AS correlation_id,
        {{jtext:$.payload.order_id}} AS order_id, {{jtext:$.payload.customer_id}} AS customer_id,
        {{jtext:$.payload.store_id}} AS store_id, {{jtext:$.payload.order_channel}} AS order_channel,
        {{jtext:$.payload.order_status}} AS order_status, {{jtext:$.payload.payment_method}} AS payment_method,
        {{jtext:$.payload.currency}} AS currency, {{jdbl:$.payload.order_total}} AS order_total,
        topic AS eventhub_name, "partition" AS eventhub_partition, "offset" AS eventhub_offset,
        CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS eventhub_enqueued_timestamp,
        "timestamp" AS arrival
    FROM rec
), firsts AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, eventhub_partition, eventhub_offset) = 1
)
SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id, order_id,
       customer_id, store_id, order_channel, order_status, payment_method, currency, order_total,
       eventhub_name, eventhub_partition, eventhub_offset, eventhub_enqueued_timestamp,
       CAST(now() AS TIMESTAMP) AS bronze_ingestion_timestamp,
       sha256(concat_ws('||', event_id, order_id)) AS event_record_hash,
       CAST(now() AS TIMESTAMP) AS _silver_processed_at
FROM firsts
WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL
  AND coalesce(order_total >= 0, false) AND coalesce(event_type = 'order_created', false)
