"""Column expressions and data quality rules. All use built-in Spark expressions, with no Python UDFs."""
