SELECT * FROM {daily_kpi} ORDER BY date LIMIT 5
