"""Column expressions composed of Spark built-in functions, usable in batch and streaming queries."""
