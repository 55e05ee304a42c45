WITH earlier_orders AS (FROM factory_orders_raw WHERE received_at < TIMESTAMP '2024-03-01'),
earlier_deliveries AS (FROM factory_deliveries_raw WHERE received_at < TIMESTAMP '2024-03-01')
SELECT * FROM (
    WITH factory_orders_raw AS (FROM earlier_orders), factory_deliveries_raw AS (FROM earlier_deliveries)
    SELECT * FROM {clean_orders}
)
