"""Readers and writers for files, catalog tables, snapshots and the archive of landed files."""
