"""Parquet tables with atomic commits and idempotent writes."""
