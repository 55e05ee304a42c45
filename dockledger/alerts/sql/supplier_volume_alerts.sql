SELECT *, round_even((current_value - previous_value) / previous_value * 10000, 0) / 10000 AS pct_change
FROM (
    SELECT supplier_id, date, lag(date) OVER series AS previous_date,
           count(*) AS current_value, lag(count(*)) OVER series AS previous_value
    FROM (SELECT supplier_id, order_date::DATE AS date FROM {valid_orders} WHERE supplier_id IS NOT NULL)
    GROUP BY supplier_id, date
    WINDOW series AS (PARTITION BY supplier_id ORDER BY date)
)
WHERE 5 * current_value < 3 * previous_value
