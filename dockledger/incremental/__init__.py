"""Stored tables that are updated incrementally with each load."""
