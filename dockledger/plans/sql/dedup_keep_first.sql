SELECT * EXCLUDE (received_at)
FROM factory_orders_raw
QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
