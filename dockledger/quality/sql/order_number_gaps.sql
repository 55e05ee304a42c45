SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end, gap_end - gap_start + 1 AS missing
FROM (
    SELECT DISTINCT try_cast(order_id[3:] AS BIGINT) AS number
    FROM factory_orders_raw
    WHERE regexp_full_match(order_id, 'PO[0-9]{1,18}')
)
QUALIFY missing > 0
