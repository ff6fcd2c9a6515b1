"""Readers for the warehouse's inputs: Parquet sources, uploaded CSV files and saved price API responses."""
