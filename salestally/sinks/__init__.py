"""Idempotent writers for Parquet tables, database tables and CSV exports."""
