SELECT plant_id, window_start, count(*) AS records, count(*) - count(supplier_id) AS missing_suppliers,
       count(*) FILTER (quantity <= 0) AS invalid_quantities
FROM (
    SELECT o.*, time_bucket(INTERVAL 6 HOUR, o.order_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    WHERE received_at BETWEEN o.order_date AND o.order_date + INTERVAL 48 HOUR
)
GROUP BY plant_id, window_start
