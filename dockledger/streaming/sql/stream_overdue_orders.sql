WITH terms AS (
    SELECT DISTINCT ON (o.order_id)
        o.order_id, o.supplier_id, greatest(o.expected_delivery_date + INTERVAL 1 DAY, received_at) AS deadline
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    WHERE o.order_id IS NOT NULL AND o.order_date IS NOT NULL AND o.expected_delivery_date IS NOT NULL AND o.quantity > 0
    ORDER BY received_at, seq
), arrivals AS (
    SELECT received_at FROM factory_orders_raw UNION ALL SELECT received_at FROM factory_deliveries_raw
)
SELECT *
FROM terms
WHERE deadline <= (SELECT max(received_at) FROM arrivals)
  AND NOT EXISTS (FROM factory_deliveries_raw AS d WHERE d.order_id = terms.order_id AND d.received_at < deadline)
