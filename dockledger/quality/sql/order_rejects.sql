SELECT seq, order_id, reason, reason LIKE 'BAD%' AND coalesce(earlier_valid, false) AS hides_valid_copy
FROM (
    SELECT seq, order_id,
        CASE WHEN order_id IS NULL THEN 'MISSING_ID'
             WHEN seq < max(seq) OVER (PARTITION BY order_id) THEN 'SUPERSEDED'
             WHEN coalesce(quantity, 0) <= 0 THEN 'BAD_QUANTITY'
             WHEN order_date IS NULL THEN 'BAD_ORDER_DATE'
             WHEN expected_delivery_date IS NULL THEN 'BAD_EXPECTED_DATE' END AS reason,
        bool_or(quantity > 0 AND order_date IS NOT NULL AND expected_delivery_date IS NOT NULL)
            OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_valid
    FROM {source_orders}
)
WHERE reason IS NOT NULL
