"""Batch and streaming analytics for an online shop's event logs, on Apache Spark."""
