"""Column expressions for SKUs, quantities, timestamps and CSV text, using only Spark built-ins."""
