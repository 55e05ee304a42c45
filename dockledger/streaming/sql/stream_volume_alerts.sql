WITH counting AS (
    SELECT o.order_id, o.order_date::DATE AS date
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    WHERE o.order_id IS NOT NULL AND o.expected_delivery_date IS NOT NULL AND o.quantity > 0
      AND received_at < o.order_date::DATE + INTERVAL 48 HOUR
)
SELECT *, round_even((current_value - previous_value) / previous_value * 10000, 0) / 10000 AS pct_change
FROM (
    SELECT date, count(DISTINCT order_id) AS current_value, lag(current_value) OVER (ORDER BY date) AS previous_value
    FROM counting
    GROUP BY date
)
WHERE 5 * current_value < 3 * previous_value
