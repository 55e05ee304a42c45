"""Batch jobs that read CSV directories and publish CSV outputs."""
