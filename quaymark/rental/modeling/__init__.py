"""Views and tables derived from the rental tables."""
