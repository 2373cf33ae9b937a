"""Incremental updates to persisted results, avoiding a full rebuild when the input changes."""
