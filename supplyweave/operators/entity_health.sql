-- Products, suppliers, stores and warehouses in one health table; the inbound-delay count is set on stores only.
SELECT * FROM {{include:product_health}}
UNION ALL BY NAME SELECT * FROM {{include:supplier_health}}
UNION ALL BY NAME SELECT * FROM {{include:store_health}}
UNION ALL BY NAME SELECT * FROM {{include:warehouse_health}}
