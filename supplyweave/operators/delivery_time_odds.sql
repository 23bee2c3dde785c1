-- Share of shipments that has arrived by each day after dispatch (Kaplan-Meier), per route type and carrier.
WITH latest AS (
    SELECT * FROM {{include:silver_shipments}}
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
),
timed AS (
    SELECT shipment_type, carrier, shipment_status = 'delivered' AND actual_delivery_date <= DATE '2026-07-01' AS arrived,
        date_diff('day', shipment_date, CASE WHEN arrived THEN actual_delivery_date ELSE DATE '2026-07-01' END) AS day
    FROM latest WHERE shipment_status <> 'delivered' OR actual_delivery_date IS NOT NULL
),
days AS (
    SELECT t.shipment_type, t.carrier, t.day, count(*) AS arrived_count,
        (SELECT count(*) FROM timed w WHERE w.shipment_type = t.shipment_type AND w.carrier IS NOT DISTINCT FROM t.carrier
            AND w.day >= t.day) AS waiting_count
    FROM timed t WHERE arrived AND day >= 0 GROUP BY t.shipment_type, t.carrier, t.day
)
SELECT *, 1 - (SELECT product(1 - d.arrived_count / d.waiting_count) FROM days d
    WHERE d.shipment_type = days.shipment_type AND d.carrier IS NOT DISTINCT FROM days.carrier AND d.day <= days.day) AS arrived_share
FROM days
