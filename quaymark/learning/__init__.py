"""Data quality checks and suggestions learned from ingested data instead of written by hand."""
