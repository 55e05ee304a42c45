SELECT * FROM {daily_kpi}
