WITH monthly AS (
    SELECT
        date_trunc('month', order_day)::DATE AS order_month, supplier_id,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT delivery_id) AS total_deliveries,
        round_even(sum(on_time_flag) / count(*) * 10000, 0) / 10000 + 0.0 AS on_time_delivery_rate,
        round_even(sum(delivery_delay_days) / count(delivery_id) * 100, 0) / 100 + 0.0 AS avg_delivery_delay_days
    FROM {clean_orders}
    WHERE supplier_id IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY order_month ORDER BY on_time_delivery_rate DESC) AS on_time_rank FROM monthly
)
SELECT ranked.*, earlier.on_time_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.supplier_id = ranked.supplier_id AND earlier.order_month = ranked.order_month - INTERVAL 1 MONTH
