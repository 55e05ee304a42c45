WITH known AS (
    SELECT run, o.*
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    JOIN (
        VALUES (1, TIMESTAMP '2023-12-01 12:00:00'), (2, TIMESTAMP '2024-02-01 12:00:00'), (3, TIMESTAMP 'infinity')
    ) AS runs(run, run_time) ON received_at < run_time
    QUALIFY o.seq = max(o.seq) OVER (PARTITION BY run, o.order_id)
), alerts AS (
    SELECT run, date, count(*) AS today, lag(count(*)) OVER (PARTITION BY run ORDER BY date) AS earlier
    FROM (SELECT *, order_date::DATE AS date FROM known)
    WHERE order_id IS NOT NULL AND date IS NOT NULL AND expected_delivery_date IS NOT NULL AND quantity > 0
    GROUP BY run, date
    QUALIFY 5 * today < 3 * earlier
)
SELECT
    date, min(run) AS first_run, max(run) AS last_run, if(max(run) = 3, 'ACTIVE', 'WITHDRAWN') AS state,
    arg_max(today, run) AS current_value, arg_max(earlier, run)::DOUBLE AS previous_value,
    round_even((current_value - previous_value) / previous_value * 10000, 0) / 10000 AS pct_change
FROM alerts
GROUP BY date
