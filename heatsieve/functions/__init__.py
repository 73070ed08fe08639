"""Column expressions for text, JSON and timestamps, using only built-in Spark functions."""
