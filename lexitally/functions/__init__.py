"""Column-level building blocks: pure expressions over Spark's built-in functions."""
