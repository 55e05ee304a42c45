SELECT seq, delivery_id, order_id,
    CASE WHEN delivery_id IS NULL THEN 'MISSING_ID'
         WHEN seq < max(seq) OVER (PARTITION BY delivery_id) THEN 'SUPERSEDED'
         WHEN coalesce(delivered_quantity, 0) <= 0 THEN 'BAD_QUANTITY'
         WHEN order_id IS NULL THEN 'MISSING_ORDER_ID'
         WHEN delivery_date IS NULL THEN 'BAD_DATE'
         WHEN sent IS NULL THEN 'ORPHAN'
         WHEN kept IS NULL THEN 'ORDER_REJECTED' END AS reason
FROM {source_deliveries}
LEFT JOIN (SELECT DISTINCT order_id, true AS sent FROM factory_orders_raw) USING (order_id)
LEFT JOIN (SELECT order_id, true AS kept FROM {valid_orders}) USING (order_id)
QUALIFY reason IS NOT NULL
