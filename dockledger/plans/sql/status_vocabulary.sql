SELECT * FROM (VALUES
    ('orders', 'created', 'CREATED'),
    ('orders', 'open', 'OPEN'),
    ('orders', 'confirmed', 'CONFIRMED'),
    ('orders', 'in progress', 'IN_PROGRESS'),
    ('deliveries', 'delivered', 'DELIVERED'),
    ('deliveries', 'complete', 'DELIVERED'),
    ('deliveries', 'completed', 'DELIVERED'),
    ('deliveries', 'late', 'LATE'),
    ('deliveries', 'on time', 'ON_TIME'),
    ('deliveries', 'ontime', 'ON_TIME')
) AS vocabulary(feed, label, standard_status)
