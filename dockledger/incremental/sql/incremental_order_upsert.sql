SELECT * EXCLUDE (seq, received_at), seq, count(*) OVER copies AS copies, min(received_at) OVER copies AS first_received_at
FROM factory_orders_raw
WHERE order_id IS NOT NULL
WINDOW copies AS (PARTITION BY order_id)
QUALIFY seq = max(seq) OVER copies
