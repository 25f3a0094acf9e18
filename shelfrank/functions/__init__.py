"""Column expressions: time arithmetic, money and JSON payloads."""
