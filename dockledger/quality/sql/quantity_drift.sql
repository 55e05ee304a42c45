WITH lots AS (
    SELECT plant_id, date_trunc('month', order_date)::DATE AS order_month, quantity
    FROM {valid_orders}
    WHERE plant_id IS NOT NULL
), steps AS (
    SELECT
        plant_id, order_month,
        sum(is_now) OVER whole AS total_orders, sum(1 - is_now) OVER whole AS previous_orders,
        sum(is_now) OVER upto AS now_through, sum(1 - is_now) OVER upto AS before_through
    FROM (
        SELECT *, 1 AS is_now FROM lots
        UNION ALL
        SELECT plant_id, (order_month + INTERVAL 1 MONTH)::DATE, quantity, 0 FROM lots
    )
    WINDOW whole AS (PARTITION BY plant_id, order_month), upto AS (PARTITION BY plant_id, order_month ORDER BY quantity)
)
SELECT plant_id, order_month, total_orders::BIGINT AS total_orders, previous_orders::BIGINT AS previous_orders,
       max(abs(now_through / total_orders - before_through / previous_orders)) AS distance
FROM steps
WHERE total_orders > 0 AND previous_orders > 0
GROUP BY 1, 2, 3, 4
