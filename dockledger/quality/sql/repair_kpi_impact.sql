WITH dates AS (
    SELECT feed, seq,
        max(recovered) FILTER (column_name = 'order_date')::VARCHAR AS placed,
        max(recovered) FILTER (column_name = 'expected_delivery_date')::DATE::VARCHAR AS due,
        max(recovered) FILTER (column_name = 'delivery_date')::VARCHAR AS came
    FROM {recover_mixed_dates}
    GROUP BY feed, seq
), altered_orders AS (
    SELECT raw.* REPLACE (
        coalesce(placed, order_date) AS order_date, coalesce(due, expected_delivery_date) AS expected_delivery_date
    )
    FROM factory_orders_raw AS raw LEFT JOIN dates ON feed = 'orders' AND dates.seq = raw.seq
), altered_deliveries AS (
    SELECT raw.* REPLACE (
        coalesce(came, delivery_date) AS delivery_date, coalesce(suggested_order_id, raw.order_id) AS order_id
    )
    FROM factory_deliveries_raw AS raw
    LEFT JOIN dates ON feed = 'deliveries' AND dates.seq = raw.seq
    LEFT JOIN {orphan_repair_candidates} AS repairs ON repairs.seq = raw.seq
)
SELECT
    date, p.total_orders, p.total_deliveries, p.on_time_delivery_rate, p.avg_delivery_delay_days,
    a.total_orders AS repaired_total_orders,
    a.total_deliveries AS repaired_total_deliveries,
    a.on_time_delivery_rate AS repaired_on_time_delivery_rate,
    a.avg_delivery_delay_days AS repaired_avg_delivery_delay_days,
    p IS DISTINCT FROM a AS differs
FROM {daily_kpi} AS p
FULL JOIN (
    WITH factory_orders_raw AS (FROM altered_orders), factory_deliveries_raw AS (FROM altered_deliveries)
    SELECT * FROM {daily_kpi}
) AS a USING (date)
