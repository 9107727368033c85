"""Declared schemas, and readers for Parquet folders and relational databases."""
