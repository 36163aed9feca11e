"""Structured Streaming jobs over the change feed: watch, publish and
maintain the current state of every document."""
