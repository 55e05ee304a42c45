WITH arrivals AS (
    SELECT 'orders' AS feed, seq, received_at, o.updated_at
    FROM factory_orders_raw JOIN {source_orders} AS o USING (seq)
    UNION ALL
    SELECT 'deliveries', seq, received_at, d.updated_at
    FROM factory_deliveries_raw JOIN {source_deliveries} AS d USING (seq)
), judged AS (
    SELECT *, updated_at + INTERVAL 24 HOUR < max(updated_at) OVER earlier AS behind
    FROM arrivals
    WHERE updated_at IS NOT NULL
    WINDOW earlier AS (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed, received_day, n AS row_count, lags[(50 * n + 99) // 100] AS median_lag,
       lags[(99 * n + 99) // 100] AS p99_lag, behind_watermark
FROM (
    SELECT feed, received_at::DATE AS received_day, count(*) AS n, count(*) FILTER (behind) AS behind_watermark,
           list_sort(list(date_diff('second', updated_at, date_trunc('second', received_at)))) AS lags
    FROM judged
    GROUP BY 1, 2
)
