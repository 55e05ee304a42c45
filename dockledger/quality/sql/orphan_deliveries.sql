SELECT *
FROM factory_deliveries_raw AS d
WHERE NOT EXISTS (FROM factory_orders_raw AS o WHERE o.order_id IS NOT DISTINCT FROM d.order_id)
