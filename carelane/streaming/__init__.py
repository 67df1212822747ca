"""Structured Streaming jobs: scoring the message stream, live totals and publishing."""
