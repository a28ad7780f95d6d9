"""Structured Streaming jobs that keep results current as new rows arrive."""
