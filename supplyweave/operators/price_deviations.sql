-- Order lines whose price differs from the list price of the product version valid at the time.
WITH i AS {{include:silver_order_items}},
typed AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
        trim(sub_category, ' ') AS sub_category, trim(brand, ' ') AS brand, unit_price, unit_cost,
        trim(supplier_id, ' ') AS supplier_id, {{iso_ts:updated_at}} AS updated_at
    FROM product_master
),
versions AS (
    SELECT product_id, unit_price, updated_at FROM typed
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND supplier_id IS NOT NULL
      AND (isnan(unit_price) OR unit_price >= 0) AND (isnan(unit_cost) OR unit_cost >= 0)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, updated_at
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST, brand DESC NULLS LAST,
                 CAST(unit_price AS VARCHAR) DESC NULLS LAST, CAST(unit_cost AS VARCHAR) DESC NULLS LAST, supplier_id DESC NULLS LAST
    ) = 1
),
priced AS (
    SELECT i.event_id, i.order_item_id, i.product_id, i.quantity, i.unit_price AS charged_price,
        coalesce(
            (SELECT arg_max(struct_pack(p := v.unit_price), v.updated_at) FROM versions v
             WHERE v.product_id = i.product_id AND v.updated_at <= i.event_timestamp),
            (SELECT arg_min(struct_pack(p := v.unit_price), coalesce(v.updated_at, TIMESTAMP '0001-01-01')) FROM versions v
             WHERE v.product_id = i.product_id)
        ).p AS list_price
    FROM i WHERE i.event_timestamp IS NOT NULL
)
SELECT event_id, order_item_id, product_id, charged_price, list_price, (charged_price - list_price) * quantity AS price_gap
FROM priced WHERE NOT isnan(charged_price) AND NOT isnan(list_price) AND abs(charged_price - list_price) > 0.005
