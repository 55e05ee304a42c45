SELECT
    row_number() OVER (ORDER BY origin DESC, seq, file_name, record_no) AS position,
    origin, order_id, plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, status, updated_at
FROM (
    SELECT 'TABLE' AS origin, * FROM factory_orders_raw
    UNION ALL BY NAME
    SELECT 'CSV' AS origin, * FROM {ingest_orders_csv}
)
