"""Structured Streaming jobs for real-time transaction validation, feature computation and decisioning."""
