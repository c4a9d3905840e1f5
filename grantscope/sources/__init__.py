"""Readers for the raw inputs: stored Parquet tables and explorer CSV exports."""
