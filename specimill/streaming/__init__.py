"""Structured Streaming jobs that keep indexes and monitors up to date."""
