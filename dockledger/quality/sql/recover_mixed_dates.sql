WITH texts AS (
    SELECT 'orders' AS feed, seq,
        unnest(['order_date', 'expected_delivery_date', 'updated_at']) AS column_name,
        unnest([raw.order_date, raw.expected_delivery_date, raw.updated_at]) AS raw_text,
        unnest([o.order_date, o.expected_delivery_date, o.updated_at]) AS moment
    FROM factory_orders_raw AS raw JOIN {source_orders} AS o USING (seq)
    UNION ALL
    SELECT 'deliveries', seq, unnest(['delivery_date', 'updated_at']),
        unnest([raw.delivery_date, raw.updated_at]), unnest([d.delivery_date, d.updated_at])
    FROM factory_deliveries_raw AS raw JOIN {source_deliveries} AS d USING (seq)
), parts AS (
    SELECT *,
        regexp_replace(raw_text, '^ +| +$', '', 'g') AS text,
        regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4})([ T]\d\d:\d\d(:\d\d)?)?') AS has_form,
        try_strptime(text[:10] || ' ' || text[12:] || '00:00:00'[length(text[12:]) + 1:],
                     ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%d.%m.%Y %H:%M:%S']) AS candidate
    FROM texts
    WHERE raw_text IS NOT NULL AND moment IS NULL
)
SELECT feed, seq, column_name, raw_text,
       CASE WHEN has_form AND year(candidate) BETWEEN 1678 AND 2261 THEN candidate END AS recovered
FROM parts
