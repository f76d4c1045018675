"""Batch jobs that read stored logs and write tables."""
