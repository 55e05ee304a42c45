WITH names AS (
    SELECT 'factory_orders_raw' AS table_name, unnest(['order_id', 'plant_id', 'supplier_id', 'material_id',
        'order_date', 'expected_delivery_date', 'quantity', 'status', 'updated_at']) AS column_name
    UNION ALL
    SELECT 'factory_deliveries_raw',
        unnest(['delivery_id', 'order_id', 'delivery_date', 'delivered_quantity', 'delivery_status', 'updated_at'])
), counts AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (
        SELECT 'factory_orders_raw' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM factory_orders_raw) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'factory_deliveries_raw', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM factory_deliveries_raw) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM names
LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
