"""Column expressions: dates, labels, numbers and CSV fields."""
