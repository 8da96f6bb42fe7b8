"""Structured Streaming jobs on the request and probe topics."""
