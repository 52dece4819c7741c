"""Structured Streaming jobs that keep tables and alerts current as the logs arrive."""
