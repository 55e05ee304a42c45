WITH RECURSIVE bookings AS (
    SELECT DISTINCT delivery_id, order_id FROM factory_deliveries_raw
), links AS (
    SELECT DISTINCT a.order_id AS here, b.order_id AS there
    FROM bookings AS a JOIN bookings AS b ON a.delivery_id = b.delivery_id AND a.order_id <> b.order_id
), reach(order_id, reached) AS (
    SELECT here, here FROM links
    UNION
    SELECT order_id, there FROM reach JOIN links ON here = reached
)
SELECT order_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY order_id
