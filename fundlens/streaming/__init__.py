"""Structured Streaming jobs over arriving round lines."""
