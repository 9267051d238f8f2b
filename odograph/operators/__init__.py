"""Reusable DataFrame transformations shared by the analyses and jobs."""
