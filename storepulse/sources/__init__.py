"""Schemas, readers and raw line parsers for the store's logs."""
