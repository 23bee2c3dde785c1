-- Master records that cleaning rejects, with the names of the columns at fault.
WITH judged AS (
    SELECT 'suppliers' AS table_name, trim(supplier_id, ' ') AS entity_id, updated_at, [
        CASE WHEN supplier_id IS NULL THEN 'supplier_id' END,
        CASE WHEN supplier_name IS NULL THEN 'supplier_name' END,
        CASE WHEN NOT coalesce(TRY_CAST(lead_time_days AS INTEGER) >= 0, false) THEN 'lead_time_days' END,
        CASE WHEN NOT coalesce(reliability_score BETWEEN 0 AND 1, false) THEN 'reliability_score' END,
        CASE WHEN NOT coalesce(quality_score BETWEEN 0 AND 1, false) THEN 'quality_score' END] AS failed
    FROM supplier_master
    UNION ALL
    SELECT 'products', trim(product_id, ' '), updated_at, [
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN product_name IS NULL THEN 'product_name' END,
        CASE WHEN supplier_id IS NULL THEN 'supplier_id' END,
        CASE WHEN NOT coalesce(unit_price >= 0, false) THEN 'unit_price' END,
        CASE WHEN NOT coalesce(unit_cost >= 0, false) THEN 'unit_cost' END]
    FROM product_master
    UNION ALL
    SELECT 'warehouses', trim(warehouse_id, ' '), updated_at, [
        CASE WHEN warehouse_id IS NULL THEN 'warehouse_id' END,
        CASE WHEN warehouse_name IS NULL THEN 'warehouse_name' END,
        CASE WHEN NOT coalesce(TRY_CAST(capacity_units AS INTEGER) > 0, false) THEN 'capacity_units' END,
        CASE WHEN NOT coalesce(current_utilization_pct BETWEEN 0 AND 1, false) THEN 'current_utilization_pct' END]
    FROM warehouse_master
    UNION ALL
    SELECT 'stores', trim(store_id, ' '), updated_at, [
        CASE WHEN store_id IS NULL THEN 'store_id' END,
        CASE WHEN store_name IS NULL THEN 'store_name' END,
        CASE WHEN warehouse_id IS NULL THEN 'warehouse_id' END,
        CASE WHEN NOT coalesce(TRY_CAST(size_sq_m AS INTEGER) > 0, false) THEN 'size_sq_m' END]
    FROM store_master
    UNION ALL
    SELECT 'customers', trim(customer_id, ' '), updated_at, [
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN customer_name IS NULL THEN 'customer_name' END,
        CASE WHEN signup_date IS NULL THEN 'signup_date' END]
    FROM customer_master
)
SELECT table_name, entity_id, updated_at, list_sort([x for x in failed if x IS NOT NULL]) AS failed_columns
FROM judged WHERE len(failed_columns) > 0
