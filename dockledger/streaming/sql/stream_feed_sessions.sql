SELECT plant_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS records
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY plant_id ORDER BY received_at, seq) AS session_no
    FROM (
        SELECT *, received_at > lag(received_at) OVER arrivals + INTERVAL 30 MINUTE AS starts
        FROM factory_orders_raw
        WINDOW arrivals AS (PARTITION BY plant_id ORDER BY received_at, seq)
    )
)
GROUP BY plant_id, session_no
