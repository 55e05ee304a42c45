WITH placed AS (SELECT plant_id, order_date::DATE AS date, order_id FROM {valid_orders})
SELECT plant_id, date, count(order_id) AS current_value
FROM (
    SELECT plant_id, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM placed))::DATE AS date
    FROM (SELECT DISTINCT plant_id FROM placed WHERE plant_id IS NOT NULL)
)
LEFT JOIN placed USING (plant_id, date)
GROUP BY plant_id, date
