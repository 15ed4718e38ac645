"""Structured Streaming jobs over the rating event feed and their idempotent sinks."""
