"""Structured Streaming jobs that process incoming quotes, news and bars."""
