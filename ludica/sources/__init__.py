"""Readers and writers: raw feeds with declared schemas, Python-literal lines, CSV export, work tables."""
