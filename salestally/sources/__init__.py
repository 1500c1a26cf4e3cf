"""Readers for the source tables, target files, regional CSV and SQL databases."""
