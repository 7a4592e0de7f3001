"""Column expressions for timestamps, prices and journey documents, composed from Spark built-in functions."""
