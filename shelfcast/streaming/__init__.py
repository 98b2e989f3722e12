"""Structured Streaming jobs: request scoring and the incrementally maintained daily table."""
