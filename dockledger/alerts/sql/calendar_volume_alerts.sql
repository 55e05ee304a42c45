SELECT *, round_even((current_value - previous_value) / previous_value * 10000, 0) / 10000 AS pct_change,
       current_value = 0 AS outage
FROM (SELECT *, lag(current_value) OVER (PARTITION BY plant_id ORDER BY date) AS previous_value FROM {plant_calendar})
WHERE 5 * current_value < 3 * previous_value
