"""Column expressions. Each takes column names and uses only Spark's built-in functions."""
