SELECT
    order_id, count(*) AS copies,
    count(DISTINCT (plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, status, updated_at))
        AS versions,
    min(seq) AS first_seq, max(seq) AS last_seq,
    concat_ws(',',
        CASE WHEN count(DISTINCT [plant_id]) > 1 THEN 'plant_id' END,
        CASE WHEN count(DISTINCT [supplier_id]) > 1 THEN 'supplier_id' END,
        CASE WHEN count(DISTINCT [material_id]) > 1 THEN 'material_id' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [expected_delivery_date]) > 1 THEN 'expected_delivery_date' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT [updated_at]) > 1 THEN 'updated_at' END) AS differing_columns
FROM factory_orders_raw
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
