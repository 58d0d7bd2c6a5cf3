"""Column expressions: text parsing and market-clock conversions."""
