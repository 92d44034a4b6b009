"""Readers for register exports: Parquet tables, CSV files and stored API responses."""
