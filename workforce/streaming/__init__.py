"""Structured Streaming jobs over arriving extracts and retention events."""
