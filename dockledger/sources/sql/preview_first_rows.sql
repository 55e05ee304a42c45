SELECT (row_number() OVER (ORDER BY seq))::INTEGER AS position, * EXCLUDE (received_at)
FROM factory_orders_raw
ORDER BY seq
LIMIT 5
