"""Column expressions built from Spark's built-in functions. All of them are safe in ANSI mode."""
