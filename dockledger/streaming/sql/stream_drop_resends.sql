SELECT *
FROM factory_orders_raw
WINDOW alike AS (
    PARTITION BY order_id, plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, status,
        updated_at
    ORDER BY received_at, seq
)
QUALIFY coalesce(received_at > lag(received_at) OVER alike + INTERVAL 24 HOUR, true)
