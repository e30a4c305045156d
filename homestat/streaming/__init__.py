"""Continuous export of feed pages with Structured Streaming."""
