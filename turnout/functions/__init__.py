"""Column expressions. Each function takes column names and returns a native Spark ``Column``."""
