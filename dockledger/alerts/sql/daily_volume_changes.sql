SELECT *, round_even((current_value - previous_value) / previous_value * 10000, 0) / 10000 + 0.0 AS pct_change
FROM (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous_date,
           count(*) AS current_value, lag(count(*)) OVER (ORDER BY date) AS previous_value
    FROM (SELECT order_date::DATE AS date FROM {valid_orders})
    GROUP BY date
)
