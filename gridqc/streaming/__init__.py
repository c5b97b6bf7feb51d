"""Structured Streaming jobs that keep digests and violation counts current."""
