"""Batch jobs that load, validate and maintain tables."""
