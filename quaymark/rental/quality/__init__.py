"""Data quality checks for the rental tables."""
