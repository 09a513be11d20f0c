"""Streaming ingestion and monitoring of the rental feeds."""
