WITH calendar AS {plant_calendar}
SELECT *, round_even((current_value - baseline) / baseline * 10000, 0) / 10000 AS pct_change
FROM (
    SELECT calendar.plant_id, calendar.date, calendar.current_value, median(earlier.current_value) AS baseline
    FROM calendar
    JOIN calendar AS earlier ON earlier.plant_id = calendar.plant_id AND calendar.date - earlier.date IN (7, 14, 21, 28)
    GROUP BY 1, 2, 3
    HAVING count(*) = 4
)
WHERE 5 * current_value < 3 * baseline
