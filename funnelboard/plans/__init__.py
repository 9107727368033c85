"""Queries for the daily report: scorecards, matrix, leaderboards, digest, extract and their intermediate steps."""
