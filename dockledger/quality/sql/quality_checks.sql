SELECT * FROM (VALUES
    ('duplicate_order_id_check', 'factory_orders_raw'),
    ('missing_supplier_id_check', 'factory_orders_raw'),
    ('invalid_order_quantity_check', 'factory_orders_raw'),
    ('orphan_delivery_check', 'factory_deliveries_raw')
) AS checks(check_name, table_name)
