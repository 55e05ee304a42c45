SELECT
    file_name, record_no,
    fields[list_position(header, 'delivery_id')] AS delivery_id,
    fields[list_position(header, 'order_id')] AS order_id,
    fields[list_position(header, 'delivery_date')] AS delivery_date,
    try_cast(regexp_extract(fields[list_position(header, 'delivered_quantity')], '^(-?[0-9]{1,15})(\.0)?$', 1) AS BIGINT)
        AS delivered_quantity,
    fields[list_position(header, 'delivery_status')] AS delivery_status,
    fields[list_position(header, 'updated_at')] AS updated_at
FROM {csv_values}
WHERE feed = 'deliveries'
