"""Column expressions: functions that take columns and return a column without a shuffle."""
