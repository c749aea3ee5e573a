"""Structured Streaming jobs that keep registry state current as records land."""
