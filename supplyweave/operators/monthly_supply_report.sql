-- One row per month: sales, returns, late shipments and mean supplier punctuality.
WITH o AS {{include:silver_orders}}, i AS {{include:silver_order_items}}, m AS {{include:silver_inventory_movements}},
sh AS {{include:silver_shipments}}, sp AS {{include:silver_supplier_performance}},
newest AS (
    SELECT strftime(shipment_date, '%Y-%m') AS month, shipment_status = 'delayed' OR delay_days > 0 AS late FROM sh
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
), ot AS (SELECT *, strftime(event_timestamp, '%Y-%m') AS month FROM o),
it AS (SELECT *, strftime(event_timestamp, '%Y-%m') AS month FROM i),
rt AS (SELECT *, strftime(event_timestamp, '%Y-%m') AS month FROM m WHERE movement_type = 'return'),
months AS (
    SELECT month FROM ot UNION SELECT month FROM it UNION SELECT month FROM rt UNION SELECT month FROM newest
    UNION SELECT performance_month FROM sp WHERE performance_month[6:7] BETWEEN '01' AND '12'
)
SELECT k.month,
    (SELECT count(*) FROM ot WHERE ot.month = k.month) AS order_count,
    (SELECT count(DISTINCT customer_id) FROM ot WHERE ot.month = k.month) AS customer_count,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM it WHERE it.month = k.month) AS units_sold,
    (SELECT coalesce(sum(line_total), 0.0::DOUBLE) FROM it WHERE it.month = k.month) AS revenue,
    (SELECT CAST(coalesce(sum(quantity_change), 0) AS BIGINT) FROM rt WHERE rt.month = k.month) AS returned_units,
    (SELECT count(*) FROM newest n WHERE n.month = k.month) AS shipment_count,
    (SELECT count(*) FROM newest n WHERE n.month = k.month AND n.late) AS delayed_shipment_count,
    (SELECT avg(on_time_delivery_rate) FROM sp WHERE performance_month = k.month) AS avg_on_time_delivery_rate
FROM months k WHERE k.month IS NOT NULL
