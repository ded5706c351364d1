"""Declared schemas, table readers and writers, and the issue log store."""
