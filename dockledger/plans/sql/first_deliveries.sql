SELECT order_id, plant_id, supplier_id, material_id, order_day, expected_delivery_date::DATE AS due_day, quantity,
       min(delivery_date)::DATE AS first_day, max(on_time_flag) AS any_on_time
FROM {clean_orders}
GROUP BY ALL
