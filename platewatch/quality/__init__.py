"""Data quality checks and audits: cleaning changes, excluded rows with reasons, and remaining invalid data."""
