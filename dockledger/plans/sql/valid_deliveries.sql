SELECT delivery_id, order_id, delivery_date, delivered_quantity, standard_status AS delivery_status, updated_at, seq
FROM (SELECT * FROM {source_deliveries} QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id))
JOIN (SELECT * FROM {status_labels} WHERE feed = 'deliveries') USING (seq)
WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL AND delivery_date IS NOT NULL AND delivered_quantity > 0
