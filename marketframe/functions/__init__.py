"""Column expressions for numbers, dates, holidays and JSON."""
