"""Exact and approximate profiling of the rental tables."""
