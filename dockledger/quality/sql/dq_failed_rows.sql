SELECT 'duplicate_order_id_check' AS check_name, 'factory_orders_raw' AS table_name, seq, order_id
FROM factory_orders_raw QUALIFY seq > min(seq) OVER (PARTITION BY order_id)
UNION ALL
SELECT 'missing_supplier_id_check', 'factory_orders_raw', seq, order_id
FROM factory_orders_raw WHERE supplier_id IS NULL
UNION ALL
SELECT 'invalid_order_quantity_check', 'factory_orders_raw', seq, order_id
FROM factory_orders_raw WHERE quantity <= 0
UNION ALL
SELECT 'orphan_delivery_check', 'factory_deliveries_raw', seq, order_id
FROM {orphan_deliveries}
