"""Readers and writers: declared schemas, table scans, stores and registries."""
