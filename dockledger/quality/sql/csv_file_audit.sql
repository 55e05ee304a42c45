WITH files AS (
    SELECT 'orders' AS feed, file_name, count(*) FILTER (replace(line, ' ', '') = '') AS blank_lines,
        ['order_id', 'plant_id', 'supplier_id', 'material_id', 'order_date', 'expected_delivery_date', 'quantity',
         'status', 'updated_at'] AS expected
    FROM order_csv_lines GROUP BY file_name
    UNION ALL
    SELECT 'deliveries', file_name, count(*) FILTER (replace(line, ' ', '') = ''),
        ['delivery_id', 'order_id', 'delivery_date', 'delivered_quantity', 'delivery_status', 'updated_at']
    FROM delivery_csv_lines GROUP BY file_name
), counted AS (
    SELECT
        feed, file_name, blank_lines, expected, coalesce(any_value(header), []) AS names,
        count(*) FILTER (record_no > 0 AND well_formed) AS records,
        count(*) FILTER (record_no > 0 AND len(fields) < len(header)) AS short_records,
        count(*) FILTER (record_no > 0 AND NOT well_formed) AS malformed_lines
    FROM files
    LEFT JOIN {csv_fields} USING (feed, file_name)
    GROUP BY feed, file_name, blank_lines, expected
)
SELECT
    feed, file_name, records, short_records, malformed_lines, blank_lines,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','), '') AS missing_columns,
    len([name FOR name IN names IF NOT list_contains(expected, name)]) AS unknown_columns
FROM counted
