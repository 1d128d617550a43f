"""Daily pipeline stages: Bronze ingestion, profiling, Silver, the Gold star schema and reports."""
