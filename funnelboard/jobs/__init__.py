"""Batch jobs that publish or maintain stored outputs. All are idempotent and safe to restart."""
