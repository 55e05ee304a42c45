"""Readers and writers for feed tables, CSV directories, stored tables and scratch space."""
