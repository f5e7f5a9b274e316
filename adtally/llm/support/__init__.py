"""Shared utilities for corpus operators: scratch tables, Arrow tasks, files, words and arrays."""
