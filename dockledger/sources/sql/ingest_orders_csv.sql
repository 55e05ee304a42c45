SELECT
    file_name, record_no,
    fields[list_position(header, 'order_id')] AS order_id,
    fields[list_position(header, 'plant_id')] AS plant_id,
    fields[list_position(header, 'supplier_id')] AS supplier_id,
    fields[list_position(header, 'material_id')] AS material_id,
    fields[list_position(header, 'order_date')] AS order_date,
    fields[list_position(header, 'expected_delivery_date')] AS expected_delivery_date,
    try_cast(regexp_extract(fields[list_position(header, 'quantity')], '^(-?[0-9]{1,15})(\.0)?$', 1) AS BIGINT)
        AS quantity,
    fields[list_position(header, 'status')] AS status,
    fields[list_position(header, 'updated_at')] AS updated_at
FROM {csv_values}
WHERE feed = 'orders'
