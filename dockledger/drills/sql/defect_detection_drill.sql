WITH good_orders AS (SELECT * FROM {valid_orders} WHERE supplier_id IS NOT NULL),
sizes AS (
    SELECT (SELECT count(*) FROM good_orders) AS n,
           (SELECT count(*) FROM {valid_deliveries} SEMI JOIN good_orders USING (order_id)) AS d
), grown AS (
    SELECT n, n + round_even(3 * n / 100, 0) AS m, d + round_even(25 * d / 1000, 0) AS c FROM sizes
)
SELECT check_name, 0::BIGINT AS failed_before, amount::BIGINT AS injected, amount::BIGINT AS failed_after
FROM (
    SELECT
        unnest(['duplicate_order_id_check', 'missing_supplier_id_check', 'invalid_order_quantity_check',
                'orphan_delivery_check']) AS check_name,
        unnest([m - n, round_even(2 * m / 100, 0), round_even(m / 100, 0), greatest(5, floor(c / 100))]) AS amount
    FROM grown
)
