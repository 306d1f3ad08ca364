"""Structured Streaming jobs over arriving applications."""
