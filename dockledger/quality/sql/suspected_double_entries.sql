SELECT order_id, lag(order_id) OVER alike AS previous_order_id,
       date_diff('second', lag(order_date) OVER alike, order_date) AS seconds_apart
FROM {valid_orders}
WHERE plant_id IS NOT NULL AND supplier_id IS NOT NULL AND material_id IS NOT NULL
WINDOW alike AS (PARTITION BY plant_id, supplier_id, material_id, quantity ORDER BY order_date, order_id)
QUALIFY seconds_apart <= 600
