"""Spark ML models. Each is trained on data before a cutoff time and scored on data after it."""
