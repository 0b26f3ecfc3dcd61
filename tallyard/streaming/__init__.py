"""Structured Streaming jobs that incrementally update stored tables and can be stopped and restarted at any time."""
