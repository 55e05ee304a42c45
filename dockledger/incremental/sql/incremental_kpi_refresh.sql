-- The whole KPI table is computed afresh after each load, and compared with the one before.
WITH loads AS (
    SELECT load_month, row_number() OVER (ORDER BY load_month) AS load_no
    FROM (
        SELECT date_trunc('month', received_at)::DATE AS load_month FROM factory_orders_raw
        UNION
        SELECT date_trunc('month', received_at)::DATE FROM factory_deliveries_raw
    )
), known_orders AS (
    SELECT load_no, load_month, o.*
    FROM {source_orders} AS o
    JOIN factory_orders_raw USING (seq)
    JOIN loads ON received_at < load_month + INTERVAL 1 MONTH
    QUALIFY o.seq = max(o.seq) OVER (PARTITION BY load_no, o.order_id)
), known_deliveries AS (
    SELECT load_no, d.*
    FROM {source_deliveries} AS d
    JOIN factory_deliveries_raw USING (seq)
    JOIN loads ON received_at < load_month + INTERVAL 1 MONTH
    QUALIFY d.seq = max(d.seq) OVER (PARTITION BY load_no, d.delivery_id)
), kpis AS (
    SELECT
        load_no, load_month, order_date::DATE AS date,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT delivery_id) AS total_deliveries,
        round_even(count(*) FILTER (delivery_date::DATE <= expected_delivery_date) / count(*) * 10000, 0) / 10000 + 0.0
            AS on_time_delivery_rate,
        round_even(sum(delivery_date::DATE - expected_delivery_date::DATE) / count(delivery_id) * 100, 0) / 100 + 0.0
            AS avg_delivery_delay_days
    FROM known_orders
    LEFT JOIN (
        FROM known_deliveries WHERE delivery_id IS NOT NULL AND delivery_date IS NOT NULL AND delivered_quantity > 0
    ) USING (load_no, order_id)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND expected_delivery_date IS NOT NULL AND quantity > 0
    GROUP BY 1, 2, 3
), revised AS (
    SELECT date, count(*)::INTEGER AS revisions, max(load_month) AS last_changed
    FROM (
        SELECT * EXCLUDE (load_month) FROM kpis
        EXCEPT
        SELECT * EXCLUDE (load_month) REPLACE (load_no + 1 AS load_no) FROM kpis
    )
    JOIN loads USING (load_no)
    GROUP BY date
)
SELECT * EXCLUDE (load_no, load_month)
FROM kpis
JOIN revised USING (date)
WHERE load_no = (SELECT max(load_no) FROM loads)
