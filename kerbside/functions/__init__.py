"""Column expressions for text, numbers, timestamps and geometry, based on Spark's built-in functions."""
