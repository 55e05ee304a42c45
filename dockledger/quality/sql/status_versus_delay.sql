SELECT
    supplier_id,
    count(*) FILTER (delivery_status = 'DELIVERED') AS labelled_delivered,
    count(*) FILTER (delivery_status = 'ON_TIME') AS labelled_on_time,
    count(*) FILTER (delivery_status = 'LATE') AS labelled_late,
    count(*) FILTER (delivery_status = 'UNKNOWN') AS labelled_unknown,
    count(*) FILTER (delivery_status = 'ON_TIME' AND delivery_delay_days > 0
                  OR delivery_status = 'LATE' AND delivery_delay_days <= 0) AS contradictions,
    contradictions / nullif(labelled_on_time + labelled_late, 0) AS contradiction_rate
FROM {clean_orders}
WHERE has_delivery = 1
GROUP BY supplier_id
