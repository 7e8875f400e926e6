"""Structured Streaming jobs that keep hourly tables up to date as feeds arrive."""
