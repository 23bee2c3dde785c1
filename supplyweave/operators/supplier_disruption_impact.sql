-- Per supplier: products, places, orders, customers, sales and late shipments that depend on it.
WITH s AS {{include:clean_suppliers}}, p AS {{include:clean_products}}, m AS {{include:silver_inventory_movements}},
i AS {{include:silver_order_items}}, sh AS {{include:silver_shipments}},
newest AS (
    SELECT * FROM sh QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
)
SELECT *, revenue / (SELECT nullif(sum(line_total), 0) FROM i) AS revenue_share FROM (SELECT s.supplier_id, s.supplier_name,
    (SELECT count(*) FROM p WHERE p.supplier_id = s.supplier_id) AS product_count,
    (SELECT count(DISTINCT m.location_id) FROM m JOIN p USING (product_id)
     WHERE p.supplier_id = s.supplier_id AND m.location_type = 'warehouse') AS warehouse_count,
    (SELECT count(DISTINCT m.location_id) FROM m JOIN p USING (product_id)
     WHERE p.supplier_id = s.supplier_id AND m.location_type = 'store') AS store_count,
    (SELECT count(DISTINCT i.event_id) FROM i JOIN p USING (product_id) WHERE p.supplier_id = s.supplier_id) AS order_count,
    (SELECT count(DISTINCT i.customer_id) FROM i JOIN p USING (product_id) WHERE p.supplier_id = s.supplier_id) AS customer_count,
    (SELECT CAST(coalesce(sum(i.quantity), 0) AS BIGINT) FROM i JOIN p USING (product_id)
     WHERE p.supplier_id = s.supplier_id) AS units_sold,
    (SELECT coalesce(sum(i.line_total), 0.0::DOUBLE) FROM i JOIN p USING (product_id)
     WHERE p.supplier_id = s.supplier_id) AS revenue,
    (SELECT count(*) FROM newest n JOIN p USING (product_id) WHERE p.supplier_id = s.supplier_id
     AND (n.shipment_status = 'delayed' OR n.delay_days > 0)) AS delayed_shipment_count
FROM s)
