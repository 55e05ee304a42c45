SELECT
    o.order_id, plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, status,
    o.updated_at AS updated_at_order,
    delivery_id, delivery_date, delivered_quantity, delivery_status,
    d.updated_at AS updated_at_delivery,
    delivery_date::DATE - expected_delivery_date::DATE AS delivery_delay_days,
    CASE WHEN delivery_date::DATE <= expected_delivery_date::DATE THEN 1 ELSE 0 END AS on_time_flag,
    (delivery_id IS NOT NULL)::INTEGER AS has_delivery,
    order_date::DATE AS order_day
FROM {valid_orders} AS o
LEFT JOIN {valid_deliveries} AS d ON d.order_id = o.order_id
