"""Batch and streaming Spark pipelines for zone statistics, request lifecycles and cache telemetry."""
