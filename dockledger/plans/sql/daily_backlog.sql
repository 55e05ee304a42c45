WITH spans AS (
    SELECT plant_id, order_day AS opens, CASE WHEN first_day < order_day THEN order_day ELSE first_day END AS closes,
           count(*) AS n
    FROM {first_deliveries}
    GROUP BY ALL
), calendar AS (
    SELECT plant_id, unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE AS date
    FROM spans
    GROUP BY plant_id
)
SELECT
    calendar.plant_id, date,
    sum(if(opens = date, n, 0))::BIGINT AS opened,
    sum(if(closes = date, n, 0))::BIGINT AS closed,
    sum(if(opens <= date AND (closes IS NULL OR closes > date), n, 0))::BIGINT AS backlog
FROM calendar
JOIN spans ON spans.plant_id IS NOT DISTINCT FROM calendar.plant_id
GROUP BY calendar.plant_id, date
