-- Silver shipments: parsed with dates, first arrival per event id, fourteen rules, hash.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
    FROM shipment_events
), parsed AS (
    SELECT
        {{jtext:$.event_id}} AS event_id, {{jtext:$.event_type}} AS event_type,
        {{jtext:$.event_version}} AS event_version, {{iso_ts:{{jtext:$.event_timestamp}}}} AS event_timestamp,
        {{jtext:$.source_system}} AS source_system, {{jtext:$.correlation_id}} AS correlation_id,
        {{jtext:$.payload.shipment_id}} AS shipment_id, {{jtext:$.payload.shipment_type}} AS shipment_type,
        {{jtext:$.payload.source_type}} AS source_type, {{jtext:$.payload.source_id}} AS source_id,
        {{jtext:$.payload.destination_type}} AS destination_type,
        {{jtext:$.payload.destination_id}} AS destination_id, {{jtext:$.payload.product_id}} AS product_id,
        {{jint:$.payload.quantity}} AS quantity,
        {{iso_date:{{jtext:$.payload.shipment_date}}}} AS shipment_date,
        {{iso_date:{{jtext:$.payload.expected_delivery_date}}}} AS expected_delivery_date,
        {{iso_date:{{jtext:$.payload.actual_delivery_date}}}} AS actual_delivery_date,
        {{jtext:$.payload.shipment_status}} AS shipment_status, {{jtext:$.payload.carrier}} AS carrier,
        {{jint:$.payload.delay_days}} AS delay_days,
        topic AS eventhub_name, "partition" AS eventhub_partition, "offset" AS eventhub_offset,
        CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS eventhub_enqueued_timestamp,
        "timestamp" AS arrival
    FROM rec
), firsts AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, eventhub_partition, eventhub_offset) = 1
)
SELECT event_id, event_type, event_version, event_timestamp, source_system, correlation_id, shipment_id,
       shipment_type, source_type, source_id, destination_type, destination_id, product_id, quantity,
       shipment_date, expected_delivery_date, actual_delivery_date, shipment_status, carrier, delay_days,
       eventhub_name, eventhub_partition, eventhub_offset, eventhub_enqueued_timestamp,
       CAST(now() AS TIMESTAMP) AS bronze_ingestion_timestamp,
       sha256(concat_ws('||', event_id, shipment_id, product_id, source_id, destination_id)) AS shipment_record_hash,
       CAST(now() AS TIMESTAMP) AS _silver_processed_at
FROM firsts
WHERE event_id IS NOT NULL AND shipment_id IS NOT NULL AND source_id IS NOT NULL AND destination_id IS NOT NULL
  AND product_id IS NOT NULL AND coalesce(event_type = 'shipment_created', false)
  AND coalesce(shipment_type IN ('supplier_to_warehouse', 'warehouse_to_store'), false)
  AND coalesce(source_type IN ('supplier', 'warehouse'), false)
  AND coalesce(destination_type IN ('warehouse', 'store'), false)
  AND coalesce(shipment_status IN ('created', 'in_transit', 'delivered', 'delayed'), false)
  AND coalesce(quantity > 0, false) AND coalesce(delay_days >= 0, false)
  AND coalesce(shipment_type <> 'supplier_to_warehouse' OR (source_type = 'supplier' AND destination_type = 'warehouse'), false)
  AND coalesce(shipment_type <> 'warehouse_to_store' OR (source_type = 'warehouse' AND destination_type = 'store'), false)
