"""In-memory kernels that a Spark task runs on one bounded batch of co-located rows."""
