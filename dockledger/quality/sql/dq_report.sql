-- Without the run's time.
SELECT check_name, table_name, count(seq) AS failed_count, if(count(seq) = 0, 'PASS', 'FAIL') AS status
FROM {quality_checks}
LEFT JOIN {dq_failed_rows} USING (check_name, table_name)
GROUP BY check_name, table_name
