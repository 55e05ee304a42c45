"""Alerts for drops in order volume and on-time rate."""
