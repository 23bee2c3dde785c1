-- Silver inventory movements: parsed after-states, first arrival per event id, eleven rules, hash.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM inventory_events
), parsed AS (
    SELECT
        {{jtext:$.event_id}} AS event_id, {{jtext:$.event_type}} AS event_type,
        {{jtext:$.event_version}} AS event_version, {{iso_ts:{{jtext:$.event_timestamp}}}} AS event_timestamp,
        {{jtext:$.source_system}} AS source_system, {{jtext:$.correlation_id}} AS correlation_id,
        {{jtext:$.payload.inventory_event_id}} AS inventory_event_id, {{jtext:$.payload.product_id}} AS product_id,
        {{jtext:$.payload.location_id}} AS location_id, {{jtext:$.payload.location_type}} AS location_type,
        {{jtext:$.payload.movement_type}} AS movement_type, {{jint:$.payload.quantity_change}} AS quantity_change,
        {{jint:$.payload.stock_on_hand_after}} AS stock_on_hand_after,
        {{jint:$.payload.reserved_stock_after}} AS reserved_stock_after,
        {{jint:$.payload.reorder_point}} AS reorder_point, {{jint:$.payload.safety_stock}} AS safety_stock,
        topic AS eventhub_name, "partition" AS eventhub_partition, "offset" AS eventhub_offset,
        CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS eventhub_enqueued_timestamp,
        "timestamp" AS arrival
    FROM rec
), firsts AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, eventhub_partition, eventhub_offset) = 1
)
SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id, inventory_event_id,
       product_id, location_id, location_type, movement_type, quantity_change, stock_on_hand_after,
       reserved_stock_after, reorder_point, safety_stock, eventhub_name, eventhub_partition, eventhub_offset,
       eventhub_enqueued_timestamp, CAST(now() AS TIMESTAMP) AS bronze_ingestion_timestamp,
       sha256(concat_ws('||', event_id, inventory_event_id, product_id, location_type, location_id))
           AS inventory_record_hash,
       CAST(now() AS TIMESTAMP) AS _silver_processed_at
FROM firsts
WHERE event_id IS NOT NULL AND inventory_event_id IS NOT NULL AND product_id IS NOT NULL
  AND location_id IS NOT NULL AND movement_type IS NOT NULL
  AND coalesce(location_type IN ('warehouse', 'store'), false)
  AND coalesce(stock_on_hand_after >= 0, false) AND coalesce(reserved_stock_after >= 0, false)
  AND coalesce(reorder_point >= 0, false) AND coalesce(safety_stock >= 0, false)
  AND coalesce(event_type = 'inventory_updated', false)
