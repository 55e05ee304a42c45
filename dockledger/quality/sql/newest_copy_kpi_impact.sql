WITH altered_orders AS (
    SELECT raw.* REPLACE (row_number() OVER (ORDER BY source.updated_at NULLS FIRST, raw.seq) AS seq)
    FROM factory_orders_raw AS raw JOIN {source_orders} AS source ON source.seq = raw.seq
), altered_deliveries AS (
    SELECT raw.* REPLACE (row_number() OVER (ORDER BY source.updated_at NULLS FIRST, raw.seq) AS seq)
    FROM factory_deliveries_raw AS raw JOIN {source_deliveries} AS source ON source.seq = raw.seq
)
SELECT
    date, p.total_orders, p.total_deliveries, p.on_time_delivery_rate, p.avg_delivery_delay_days,
    a.total_orders AS newest_total_orders,
    a.total_deliveries AS newest_total_deliveries,
    a.on_time_delivery_rate AS newest_on_time_delivery_rate,
    a.avg_delivery_delay_days AS newest_avg_delivery_delay_days,
    p IS DISTINCT FROM a AS differs
FROM {daily_kpi} AS p
FULL JOIN (
    WITH factory_orders_raw AS (FROM altered_orders), factory_deliveries_raw AS (FROM altered_deliveries)
    SELECT * FROM {daily_kpi}
) AS a USING (date)
