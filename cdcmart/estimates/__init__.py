"""Approximate aggregations and model-based estimates."""
