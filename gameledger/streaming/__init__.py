"""Structured Streaming versions of the cleaning jobs and hourly purchase counts."""
