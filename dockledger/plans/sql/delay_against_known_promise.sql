WITH promises AS (
    SELECT o.order_id, seq, received_at, o.expected_delivery_date::DATE AS due
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    WHERE o.expected_delivery_date IS NOT NULL
)
SELECT delivery_id, order_id, first_due, known_due, came - first_due AS first_delay, came - known_due AS known_delay,
       final_delay
FROM (
    SELECT
        delivery_id, order_id, delivery_date::DATE AS came, delivery_delay_days AS final_delay,
        first(due ORDER BY received_at, seq) AS first_due,
        last(due ORDER BY received_at, seq) FILTER (received_at <= delivery_date) AS known_due
    FROM {clean_orders}
    JOIN promises USING (order_id)
    WHERE has_delivery = 1
    GROUP BY ALL
)
