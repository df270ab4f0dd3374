"""Operational reports for the service. Each takes DataFrames and returns a DataFrame."""
