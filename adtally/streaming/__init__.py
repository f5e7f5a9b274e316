"""Structured Streaming versions of the merge and load jobs, tolerant of restarts and late data."""
