"""Operators for preparing text corpora: sharding, filtering, de-duplication, mixing and encoding."""
