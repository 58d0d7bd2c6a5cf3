"""Stored tables: partitioned history, staging, replacement, upsert and the load log."""
