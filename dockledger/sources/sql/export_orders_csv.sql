SELECT
    row_number() OVER (ORDER BY seq) AS position,
    nullif(order_id, '') AS order_id,
    nullif(plant_id, '') AS plant_id,
    nullif(supplier_id, '') AS supplier_id,
    nullif(material_id, '') AS material_id,
    nullif(order_date, '') AS order_date,
    nullif(expected_delivery_date, '') AS expected_delivery_date,
    quantity,
    nullif(status, '') AS status,
    nullif(updated_at, '') AS updated_at
FROM factory_orders_raw
