SELECT
    order_id, quantity, deliveries, delivered AS delivered_quantity, on_time_quantity,
    delivered / quantity AS fill_rate, on_time_quantity >= quantity AS on_time_in_full, first_delivery, last_delivery
FROM (
    SELECT
        order_id, quantity, count(delivery_id) AS deliveries,
        coalesce(sum(delivered_quantity), 0)::BIGINT AS delivered,
        coalesce(sum(delivered_quantity * on_time_flag), 0)::BIGINT AS on_time_quantity,
        min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
    FROM {clean_orders}
    GROUP BY order_id, quantity
)
