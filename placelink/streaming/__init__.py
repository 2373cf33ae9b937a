"""Structured Streaming jobs that keep records, links and counts up to date."""
