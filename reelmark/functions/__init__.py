"""Column-to-column functions, all composed of Spark's built-in expressions."""
