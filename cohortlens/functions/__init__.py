"""Column expressions: date arithmetic, rates and special functions."""
