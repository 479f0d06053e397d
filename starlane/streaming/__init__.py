"""Structured Streaming forms of the bronze loads and landing monitors."""
