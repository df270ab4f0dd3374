"""Queries for model training and scoring."""
