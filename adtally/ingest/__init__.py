"""Warehouse ingestion: the initial load and incremental loads of exported logs."""
