"""Column expressions built on native Spark functions. None of them raises on malformed input."""
