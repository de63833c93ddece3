"""Column expressions. All are native Spark expressions and ignore the session time zone."""
