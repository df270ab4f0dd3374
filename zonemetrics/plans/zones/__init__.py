"""Queries on zones and their features."""
