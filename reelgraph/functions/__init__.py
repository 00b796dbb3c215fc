"""Column expressions used by the catalogue jobs; all are Spark built-ins."""
