"""Spark jobs that ingest source tables into a warehouse and run data quality checks."""

__version__ = "0.1.0"
