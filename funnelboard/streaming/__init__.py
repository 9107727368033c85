"""Structured Streaming jobs that consume the order update feed."""
