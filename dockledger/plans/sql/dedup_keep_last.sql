SELECT * EXCLUDE (received_at)
FROM factory_orders_raw
QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
