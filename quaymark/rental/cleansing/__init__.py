"""Detect and remove data quality issues that span multiple rows."""
