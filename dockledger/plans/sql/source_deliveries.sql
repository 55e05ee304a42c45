SELECT
    seq, delivery_id, order_id,
    CASE WHEN strftime(came, '%Y-%m-%d %H:%M:%S') = delivery_date AND year(came) BETWEEN 1678 AND 2261
         THEN came END AS delivery_date,
    delivered_quantity, delivery_status,
    CASE WHEN strftime(changed, '%Y-%m-%d %H:%M:%S') = updated_at AND year(changed) BETWEEN 1678 AND 2261
         THEN changed END AS updated_at
FROM (
    SELECT *,
        try_strptime(delivery_date, '%Y-%m-%d %H:%M:%S') AS came,
        try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS changed
    FROM factory_deliveries_raw
)
