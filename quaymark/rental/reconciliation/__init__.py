"""Reconciliation and repair of landing tables against their sources."""
