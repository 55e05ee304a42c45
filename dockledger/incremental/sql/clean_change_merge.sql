WITH old_rows AS {clean_orders_before_march}, new_rows AS {clean_orders}
SELECT
    if(EXISTS (FROM old_rows AS o WHERE o.order_id = n.order_id AND o.delivery_id IS NOT DISTINCT FROM n.delivery_id),
       'UPDATE', 'INSERT') AS change,
    *
FROM (FROM new_rows EXCEPT FROM old_rows) AS n
UNION ALL
SELECT 'DELETE', *
FROM old_rows AS o
WHERE NOT EXISTS (FROM new_rows AS n WHERE o.order_id = n.order_id AND o.delivery_id IS NOT DISTINCT FROM n.delivery_id)
