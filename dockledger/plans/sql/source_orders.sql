SELECT
    seq, order_id, plant_id, supplier_id, material_id,
    CASE WHEN strftime(placed, '%Y-%m-%d %H:%M:%S') = order_date AND year(placed) BETWEEN 1678 AND 2261
         THEN placed END AS order_date,
    CASE WHEN strftime(due, '%Y-%m-%d') = expected_delivery_date AND year(due) BETWEEN 1678 AND 2261
         THEN due END AS expected_delivery_date,
    quantity, status,
    CASE WHEN strftime(changed, '%Y-%m-%d %H:%M:%S') = updated_at AND year(changed) BETWEEN 1678 AND 2261
         THEN changed END AS updated_at
FROM (
    SELECT *,
        try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS placed,
        try_strptime(expected_delivery_date, '%Y-%m-%d') AS due,
        try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS changed
    FROM factory_orders_raw
)
