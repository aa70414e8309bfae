"""Column expressions and a few per-value codecs that have no built-in Spark equivalent."""
