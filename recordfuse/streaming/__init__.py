"""Structured Streaming jobs that keep the company outputs current as source rows arrive."""
