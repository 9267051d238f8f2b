"""Metrics and analyses. Each takes prepared events and returns a DataFrame."""
