-- Silver order items: one row per order line, first arrival per (event id, item id), item rules, hash.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM order_events
), headers AS (
    SELECT
        {{jtext:$.event_id}} AS event_id, {{jtext:$.event_type}} AS event_type,
        {{jtext:$.event_version}} AS event_version, {{iso_ts:{{jtext:$.event_timestamp}}}} AS event_timestamp,
        {{jtext:$.source_system}} AS source_system, {{jtext:$.correlation_id}} AS correlation_id,
        {{jtext:$.payload.order_id}} AS order_id, {{jtext:$.payload.customer_id}} AS customer_id,
        {{jtext:$.payload.store_id}} AS store_id,
        CASE WHEN json_type(j, '$.payload.items') = 'ARRAY' THEN json_extract(j, '$.payload.items') END AS items,
        topic AS eventhub_name, "partition" AS eventhub_partition, "offset" AS eventhub_offset,
        CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS eventhub_enqueued_timestamp,
        "timestamp" AS arrival
    FROM rec
), lines AS (
    SELECT h.*, pos, json_extract(h.items, '$[' || pos || ']') AS el
    FROM headers h, LATERAL (SELECT unnest(range(CAST(json_array_length(h.items) AS BIGINT))) AS pos)
    WHERE h.items IS NOT NULL
), typed AS (
    SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id, order_id,
           customer_id, store_id,
           json_extract_string(el, '$.order_item_id') AS order_item_id,
           json_extract_string(el, '$.product_id') AS product_id,
           CASE WHEN json_type(el, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(el, '$.quantity') AS INTEGER) END AS quantity,
           CASE WHEN json_type(el, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(el, '$.unit_price') AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(el, '$.discount_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(el, '$.discount_pct') AS DOUBLE) END AS discount_pct,
           CASE WHEN json_type(el, '$.line_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(el, '$.line_total') AS DOUBLE) END AS line_total,
           eventhub_name, eventhub_partition, eventhub_offset, eventhub_enqueued_timestamp, arrival, pos
    FROM lines
), firsts AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY event_id, order_item_id ORDER BY arrival, eventhub_partition, eventhub_offset, pos) = 1
)
SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id, order_id,
       customer_id, store_id, order_item_id, product_id, quantity, unit_price, discount_pct, line_total,
       eventhub_name, eventhub_partition, eventhub_offset, eventhub_enqueued_timestamp,
       CAST(now() AS TIMESTAMP) AS bronze_ingestion_timestamp,
       sha256(concat_ws('||', event_id, order_item_id)) AS order_item_record_hash,
       CAST(now() AS TIMESTAMP) AS _silver_processed_at
FROM firsts
WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND coalesce(quantity > 0, false) AND coalesce(line_total >= 0, false)
