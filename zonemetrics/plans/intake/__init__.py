"""Queries on requests: their parameters, keys and routing, and the service that handles them."""
