"""Readers for inspection data sources: tables, CSV files and a paginated JSON endpoint."""
