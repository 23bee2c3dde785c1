-- Latest after-state per product and location: every movement at the newest non-null event time.
WITH m AS {{include:silver_inventory_movements}}
SELECT product_id, location_type, location_id, event_id, event_timestamp, movement_type, quantity_change,
       stock_on_hand_after, reserved_stock_after, reorder_point, safety_stock
FROM m
WHERE event_timestamp IS NOT NULL
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY product_id, location_type, location_id)
