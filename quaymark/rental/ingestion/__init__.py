"""Ingestion of the rental tables."""
