"""Structured Streaming jobs that read landing directories instead of polling the source."""
