"""Readers for Parquet tables and CSV export files."""
