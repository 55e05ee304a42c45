WITH copies AS (
    SELECT raw.*, o.updated_at AS changed FROM factory_orders_raw AS raw JOIN {source_orders} AS o USING (seq)
)
SELECT
    order_id, kept.seq AS kept_seq, newest.seq AS newest_seq,
    date_diff('second', kept.changed, newest.changed) AS seconds_behind,
    kept.order_date IS DISTINCT FROM newest.order_date
        OR kept.expected_delivery_date IS DISTINCT FROM newest.expected_delivery_date
        OR kept.quantity IS DISTINCT FROM newest.quantity AS changes_values
FROM (SELECT DISTINCT ON (order_id) * FROM copies ORDER BY seq DESC) AS kept
JOIN (SELECT DISTINCT ON (order_id) * FROM copies ORDER BY changed DESC NULLS LAST, seq DESC) AS newest USING (order_id)
WHERE kept.changed < newest.changed
