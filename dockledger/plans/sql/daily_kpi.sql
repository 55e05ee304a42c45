SELECT
    order_day AS date,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT delivery_id) AS total_deliveries,
    round_even(sum(on_time_flag) / count(*) * 10000, 0) / 10000 + 0.0 AS on_time_delivery_rate,
    round_even(sum(delivery_delay_days) / count(delivery_id) * 100, 0) / 100 + 0.0 AS avg_delivery_delay_days
FROM {clean_orders}
GROUP BY order_day
