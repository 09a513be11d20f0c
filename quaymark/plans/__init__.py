"""YAML-configured runs that load data, run checks and build models."""
