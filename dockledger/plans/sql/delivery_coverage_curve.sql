WITH waits AS (
    SELECT
        plant_id, coalesce(first_day < DATE '2024-04-01', false) AS came,
        if(came, greatest(first_day - order_day, 0), DATE '2024-03-31' - order_day) AS wait
    FROM {first_deliveries}
    WHERE order_day < DATE '2024-04-01'
), steps AS (
    SELECT step.plant_id, step.wait::INTEGER AS wait_days, count(*) AS at_risk,
           count(*) FILTER (came AND waits.wait = step.wait) AS delivered
    FROM (SELECT DISTINCT plant_id, wait FROM waits WHERE came) AS step
    JOIN waits ON waits.plant_id IS NOT DISTINCT FROM step.plant_id AND waits.wait >= step.wait
    GROUP BY step.plant_id, step.wait
)
SELECT *, 1 - product(1 - delivered / at_risk) OVER (PARTITION BY plant_id ORDER BY wait_days) AS delivered_share
FROM steps
