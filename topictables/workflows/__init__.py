"""Batch workflows that modify stored tables in multiple restartable steps."""
