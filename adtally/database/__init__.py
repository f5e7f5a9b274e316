"""Dimension merges and mart loads for tables in a SQL database."""
