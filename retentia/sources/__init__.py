"""Declared schemas, readers and writers of the raw and published tables."""
