"""Queries on work items, responses, timeouts and dead letters."""
