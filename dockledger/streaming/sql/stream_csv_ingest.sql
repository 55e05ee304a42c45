SELECT file_name, count(*) AS records, count(*) - count(supplier_id) AS missing_suppliers,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM {ingest_orders_csv}
GROUP BY file_name
