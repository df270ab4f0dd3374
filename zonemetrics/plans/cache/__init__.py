"""Queries on cache keys and stored results."""
