WITH checked AS (
    SELECT check_name, seq, received_at::DATE AS received_day
    FROM {quality_checks}
    JOIN (
        SELECT 'factory_orders_raw' AS table_name, seq, received_at FROM factory_orders_raw
        UNION ALL
        SELECT 'factory_deliveries_raw', seq, received_at FROM factory_deliveries_raw
    ) USING (table_name)
)
SELECT received_day, check_name, count(*) AS rows_checked, count(table_name) AS failed_count,
       failed_count / rows_checked AS failed_share, if(failed_count = 0, 'PASS', 'FAIL') AS status
FROM checked
LEFT JOIN {dq_failed_rows} USING (check_name, seq)
GROUP BY received_day, check_name
