SELECT order_id, plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity,
       standard_status AS status, updated_at, seq
FROM (SELECT * FROM {source_orders} QUALIFY seq = max(seq) OVER (PARTITION BY order_id))
JOIN (SELECT * FROM {status_labels} WHERE feed = 'orders') USING (seq)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND expected_delivery_date IS NOT NULL AND quantity > 0
