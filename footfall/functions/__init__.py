"""Column expressions used across jobs; all are Spark built-ins."""
