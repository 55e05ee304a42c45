"""Reproducible defect injection into feeds, for verifying that quality rules detect the expected defects."""
