WITH members AS (
    SELECT order_date::DATE AS date, unnest(['total', 'plant_id', 'supplier_id', 'material_id']) AS scope,
           unnest(['all', plant_id, supplier_id, material_id]) AS member
    FROM {valid_orders}
), pairs AS (
    SELECT scope, member, count(*) AS today, lag(count(*)) OVER (PARTITION BY scope, member ORDER BY date) AS earlier
    FROM members
    WHERE member IS NOT NULL
    GROUP BY scope, member, date
), grid AS (
    SELECT scope, unnest(range(10, 100, 10))::INTEGER AS drop_percent
    FROM (SELECT unnest(['total', 'plant_id', 'supplier_id', 'material_id']) AS scope)
)
SELECT
    scope, drop_percent, count(earlier) AS comparisons,
    count(*) FILTER (100 * (earlier - today) > drop_percent * earlier) AS alerts,
    count(DISTINCT member) FILTER (100 * (earlier - today) > drop_percent * earlier) AS series_alerted
FROM grid
LEFT JOIN pairs USING (scope)
GROUP BY scope, drop_percent
