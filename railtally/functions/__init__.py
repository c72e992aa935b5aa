"""Column expressions: dates, text repairs, checks and seasonal terms."""
