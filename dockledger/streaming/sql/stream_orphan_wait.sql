SELECT seq, delivery_id, order_id, received_at
FROM factory_deliveries_raw AS d
WHERE order_id IS NOT NULL
  AND NOT EXISTS (
      FROM factory_orders_raw AS o WHERE o.order_id = d.order_id AND o.received_at <= d.received_at + INTERVAL 24 HOUR
  )
