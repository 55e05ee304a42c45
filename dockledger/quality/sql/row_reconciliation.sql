WITH good_orders AS {valid_orders},
good_deliveries AS {valid_deliveries},
records AS (
    SELECT 'orders' AS feed, quantity,
        CASE WHEN seq IN (SELECT seq FROM good_orders SEMI JOIN good_deliveries USING (order_id)) THEN 5
             WHEN seq IN (SELECT seq FROM good_orders) THEN 4
             WHEN seq = max(seq) OVER (PARTITION BY order_id) THEN if(quantity > 0, 3, 2) ELSE 1 END AS reaches
    FROM factory_orders_raw
    UNION ALL
    SELECT 'deliveries', delivered_quantity,
        CASE WHEN seq IN (SELECT seq FROM good_deliveries SEMI JOIN good_orders USING (order_id)) THEN 5
             WHEN seq IN (SELECT seq FROM good_deliveries) THEN 4
             WHEN seq = max(seq) OVER (PARTITION BY delivery_id) THEN if(delivered_quantity > 0, 3, 2) ELSE 1 END
    FROM factory_deliveries_raw
), stages AS (
    SELECT feed, unnest(['raw', 'deduplicated', 'positive', 'complete', 'matched']) AS stage, unnest(range(1, 6)) AS step
    FROM (VALUES ('orders'), ('deliveries')) AS feeds(feed)
)
SELECT
    feed, stage,
    count(*) FILTER (reaches >= step) AS row_count,
    coalesce(sum(quantity) FILTER (reaches >= step), 0)::BIGINT AS total_quantity,
    count(*) FILTER (reaches = step - 1) AS rows_removed
FROM stages
LEFT JOIN records USING (feed)
GROUP BY feed, stage
