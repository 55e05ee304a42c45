SELECT seq, delivery_id, d.order_id, count(o.order_id) AS candidates,
       CASE WHEN count(o.order_id) = 1 THEN min(o.order_id) END AS suggested_order_id
FROM {orphan_deliveries} AS d
LEFT JOIN (SELECT DISTINCT order_id FROM factory_orders_raw) AS o
    ON nullif(upper(regexp_replace(o.order_id, '[^A-Za-z0-9]', '', 'g')), '')
     = upper(regexp_replace(d.order_id, '[^A-Za-z0-9]', '', 'g'))
WHERE d.order_id IS NOT NULL
GROUP BY seq, delivery_id, d.order_id
