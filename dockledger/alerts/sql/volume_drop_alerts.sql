-- Without the run's time.
SELECT 'ORDER_VOLUME_DROP' AS alert_type, date, current_value, previous_value::DOUBLE AS previous_value, pct_change,
       'Daily total_orders dropped by more than 40% compared with the previous day.' AS message
FROM {daily_volume_changes}
WHERE 5 * current_value < 3 * previous_value
