"""Structured Streaming jobs: land image rows and transform lines as they arrive."""
