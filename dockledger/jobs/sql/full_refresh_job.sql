WITH factory_orders_raw AS {exported_orders}, factory_deliveries_raw AS {exported_deliveries}
SELECT output_name, row_count, coalesce(control, 0)::BIGINT AS control_total
FROM (
    SELECT 'factory_orders_clean' AS output_name, count(*) AS row_count, sum(has_delivery) AS control FROM {clean_orders}
    UNION ALL
    SELECT 'daily_factory_kpi', count(*), sum(total_deliveries) FROM {daily_kpi}
    UNION ALL
    SELECT 'dq_report', count(*), sum(failed_count) FROM {dq_report}
    UNION ALL
    SELECT 'alert_log', count(*), sum(current_value) FROM {volume_drop_alerts}
)
