"""Queries on metric events."""
