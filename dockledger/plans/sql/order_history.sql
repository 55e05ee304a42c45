WITH records AS (
    SELECT o.order_id, seq, o.plant_id, o.supplier_id, o.material_id, o.order_date, o.expected_delivery_date,
           o.quantity, standard_status AS status, received_at AS valid_from
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    JOIN (SELECT * FROM {status_labels} WHERE feed = 'orders') USING (seq)
    WHERE o.order_id IS NOT NULL
), starts AS (
    SELECT * FROM records
    QUALIFY (plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, status)
        IS DISTINCT FROM lag((plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, status))
        OVER (PARTITION BY order_id ORDER BY seq)
)
SELECT order_id, row_number() OVER life AS version_no, * EXCLUDE (order_id), lead(valid_from) OVER life AS valid_to
FROM starts
WINDOW life AS (PARTITION BY order_id ORDER BY seq)
