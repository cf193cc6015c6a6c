"""Predefined jobs that build and maintain warehouse tables from a source directory."""
