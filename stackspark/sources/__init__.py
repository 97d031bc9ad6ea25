"""Readers of the landed tables, catalog builders and image sinks."""
