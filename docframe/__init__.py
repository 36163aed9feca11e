"""Document analytics on Spark: DataFrame jobs over collections of nested
JSON-like documents."""
