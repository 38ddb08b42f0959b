"""Column expressions: money, months, text and CSV fields."""
