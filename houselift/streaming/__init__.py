"""Incremental jobs: Structured Streaming queries and day-by-day table merges."""
