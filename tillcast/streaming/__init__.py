"""Structured Streaming jobs that incrementally update stored tables as order lines arrive."""
