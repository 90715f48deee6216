"""Column expressions for row-level business rules, using only Spark built-in functions."""
