"""Idempotent writers for full tables, date partitions, numbered batches and CSV exports."""
