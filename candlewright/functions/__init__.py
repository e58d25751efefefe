"""Column expressions: time parsing, formatting and bucketing, and order keys."""
