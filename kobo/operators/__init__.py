"""Reusable DataFrame transformations; each takes and returns DataFrames and adds no action."""
