SELECT
    supplier_id, n AS deliveries, delays[1] AS min_delay,
    delays[(50 * n + 99) // 100] AS p50, delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99,
    delays[n] AS max_delay
FROM (
    SELECT supplier_id, count(*) AS n, list_sort(list(delivery_delay_days)) AS delays
    FROM {clean_orders}
    WHERE has_delivery = 1
    GROUP BY supplier_id
)
