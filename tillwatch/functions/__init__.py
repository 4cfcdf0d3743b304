"""Column expressions: time, distance, statistics and strict text parsing."""
