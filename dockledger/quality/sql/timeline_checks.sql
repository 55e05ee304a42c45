WITH clean AS {clean_orders}
SELECT * FROM (
    SELECT 'DUE_BEFORE_ORDER' AS rule, order_id, NULL::VARCHAR AS delivery_id,
           date_diff('second', expected_delivery_date, order_day::TIMESTAMP) AS seconds_off FROM clean
    UNION
    SELECT 'UPDATED_BEFORE_ORDER', order_id, NULL, date_diff('second', updated_at_order, order_date) FROM clean
    UNION
    SELECT 'DELIVERED_BEFORE_ORDER', order_id, delivery_id, date_diff('second', delivery_date, order_date) FROM clean
    UNION
    SELECT 'UPDATED_BEFORE_DELIVERY', order_id, delivery_id, date_diff('second', updated_at_delivery, delivery_date)
    FROM clean
)
WHERE seconds_off > 0
