"""Column expressions. Each takes columns, returns a column and works in both batch and streaming queries."""
