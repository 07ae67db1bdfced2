"""Structured Streaming jobs that keep cleaned tables current as raw rows arrive."""
