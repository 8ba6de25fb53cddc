"""Structured Streaming jobs that keep keyed result tables up to date."""
