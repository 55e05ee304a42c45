WITH weeks AS (
    SELECT supplier_id, date_trunc('week', order_day)::DATE AS week_start, count(*) AS n, sum(on_time_flag) AS on_time
    FROM {clean_orders}
    GROUP BY 1, 2
)
SELECT weeks.supplier_id, weeks.week_start, weeks.n AS row_count,
       weeks.on_time / weeks.n AS current_rate, earlier.on_time / earlier.n AS previous_rate
FROM weeks
JOIN weeks AS earlier ON earlier.supplier_id = weeks.supplier_id AND earlier.week_start = weeks.week_start - 7
WHERE 5 * weeks.on_time * earlier.n < 3 * earlier.on_time * weeks.n
