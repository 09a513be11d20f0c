"""Data quality and load monitoring for the rental tables."""
