SELECT feed, seq, spelling, label, coalesce(standard_status, 'UNKNOWN') AS standard_status
FROM (
    SELECT *, translate(
        regexp_replace(spelling, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
    FROM (
        SELECT 'orders' AS feed, seq, status AS spelling FROM factory_orders_raw
        UNION ALL
        SELECT 'deliveries', seq, delivery_status FROM factory_deliveries_raw
    )
)
LEFT JOIN {status_vocabulary} USING (feed, label)
