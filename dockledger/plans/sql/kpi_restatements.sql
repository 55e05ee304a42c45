WITH order_rows AS (
    SELECT o.*, received_at FROM {source_orders} AS o JOIN factory_orders_raw USING (seq)
), delivery_rows AS (
    SELECT d.*, received_at FROM {source_deliveries} AS d JOIN factory_deliveries_raw USING (seq)
), known_orders AS (
    SELECT * FROM (
        SELECT *, order_date::DATE + age_days AS cut_off FROM (SELECT *, unnest([1, 7, 28]) AS age_days FROM order_rows)
    ) AS o
    WHERE order_id IS NOT NULL AND expected_delivery_date IS NOT NULL AND quantity > 0 AND received_at < cut_off
      AND NOT EXISTS (FROM order_rows AS l WHERE l.order_id = o.order_id AND l.seq > o.seq AND l.received_at < o.cut_off)
), known_deliveries AS (
    SELECT o.seq, age_days, delivery_id, delivery_date::DATE - expected_delivery_date::DATE AS delay
    FROM known_orders AS o
    JOIN delivery_rows AS d ON d.order_id = o.order_id AND d.received_at < cut_off
    WHERE delivery_id IS NOT NULL AND delivery_date IS NOT NULL AND delivered_quantity > 0
      AND NOT EXISTS (
          FROM delivery_rows AS l WHERE l.delivery_id = d.delivery_id AND l.seq > d.seq AND l.received_at < o.cut_off
      )
)
SELECT
    order_date::DATE AS date, age_days,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT delivery_id) AS total_deliveries,
    round_even(count(*) FILTER (delay <= 0) / count(*) * 10000, 0) / 10000 + 0.0 AS on_time_delivery_rate,
    round_even(sum(delay) / count(delay) * 100, 0) / 100 + 0.0 AS avg_delivery_delay_days
FROM known_orders
LEFT JOIN known_deliveries USING (seq, age_days)
GROUP BY 1, 2
