"""Column functions: time, keys, text.  All are built-in Spark expressions."""
