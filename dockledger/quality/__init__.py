"""Data-quality checks, quarantines and profiles of the raw feeds."""
