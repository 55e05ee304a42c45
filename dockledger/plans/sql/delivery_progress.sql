SELECT
    delivery_id, order_id, delivery_no, cumulative_quantity,
    greatest(quantity - cumulative_quantity, 0) AS remaining_quantity,
    delivery_no IS NOT DISTINCT FROM
        min(delivery_no) FILTER (cumulative_quantity >= quantity) OVER (PARTITION BY order_id) AS completes_order
FROM (
    SELECT *, row_number() OVER so_far AS delivery_no, (sum(delivered_quantity) OVER so_far)::BIGINT AS cumulative_quantity
    FROM {clean_orders}
    WHERE has_delivery = 1
    WINDOW so_far AS (PARTITION BY order_id ORDER BY delivery_date, delivery_id)
)
