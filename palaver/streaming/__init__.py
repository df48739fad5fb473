"""Structured Streaming jobs: exports and feed events processed as they land."""
