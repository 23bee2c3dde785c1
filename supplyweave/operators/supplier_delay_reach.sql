-- Per supplier and stocking store: delayed shipments of the supplier's products the store stocks.
WITH e AS {{include:supplies_edges}},
rep AS {{include:store_replenishment}},
st AS {{include:clean_stores}},
p AS {{include:clean_products}},
mv AS {{include:moves_edges}},
sh AS {{include:shipment_nodes}},
stocks AS (
    SELECT DISTINCT store_id, product_id FROM rep
    WHERE store_id IN (SELECT store_id FROM st) AND product_id IN (SELECT product_id FROM p)
),
delayed AS (
    SELECT mv.product_id, count(DISTINCT mv.shipment_id) AS n
    FROM mv JOIN sh ON mv.shipment_id = sh.shipment_id WHERE sh.is_delayed GROUP BY mv.product_id
)
SELECT e.supplier_id, s.store_id, CAST(sum(d.n) AS BIGINT) AS delayed_shipment_count,
       count(DISTINCT e.product_id) AS affected_product_count
FROM e JOIN delayed d ON e.product_id = d.product_id JOIN stocks s ON e.product_id = s.product_id
GROUP BY e.supplier_id, s.store_id
HAVING sum(d.n) > 0
