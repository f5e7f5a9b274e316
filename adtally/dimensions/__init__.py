"""Incremental updates of dimension tables from their staged change logs."""
