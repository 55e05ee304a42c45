SELECT row_number() OVER (ORDER BY file_name, record_no) AS seq, * FROM {ingest_deliveries_csv}
