SELECT
    plant_id, supplier_id, count(*) AS overdue_orders, sum(quantity)::BIGINT AS overdue_quantity,
    count(*) FILTER (days BETWEEN 1 AND 7) AS days_1_7,
    count(*) FILTER (days BETWEEN 8 AND 30) AS days_8_30,
    count(*) FILTER (days > 30) AS days_over_30,
    max(days)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2024-04-01' - due_day AS days FROM {first_deliveries})
WHERE days > 0 AND (first_day IS NULL OR first_day >= DATE '2024-04-01')
GROUP BY plant_id, supplier_id
