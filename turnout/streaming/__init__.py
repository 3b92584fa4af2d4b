"""Structured Streaming jobs that keep tables current as changes and messages arrive."""
