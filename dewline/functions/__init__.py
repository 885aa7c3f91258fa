"""Column expressions based on built-in Spark functions, shared by batch and streaming jobs."""
