"""Structured Streaming jobs over arriving match-log lines."""
