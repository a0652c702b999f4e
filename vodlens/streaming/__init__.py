"""Structured Streaming jobs over the session and landing tables."""
