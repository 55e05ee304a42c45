WITH members AS (
    SELECT order_date::DATE AS order_day, unnest(['plant_id', 'supplier_id', 'material_id']) AS dimension,
           unnest([plant_id, supplier_id, material_id]) AS member
    FROM {valid_orders}
), losses AS (
    SELECT date, dimension, member, alert.previous_value - alert.current_value AS fall,
           count(*) FILTER (order_day = date) AS today, count(*) FILTER (order_day = previous_date) AS earlier
    FROM {daily_volume_changes} AS alert
    JOIN members ON order_day IN (date, previous_date)
    WHERE 5 * alert.current_value < 3 * alert.previous_value
    GROUP BY 1, 2, 3, 4
)
SELECT
    date, dimension,
    (row_number() OVER (PARTITION BY date, dimension ORDER BY earlier - today DESC, member NULLS LAST))::INTEGER
        AS driver_rank,
    member, today AS current_value, earlier AS previous_value, (earlier - today) / fall AS share_of_drop
FROM losses
WHERE earlier > today
QUALIFY driver_rank <= 5
