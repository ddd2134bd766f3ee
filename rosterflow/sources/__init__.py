"""Readers and writers for tables, feed files, document folders and remote directories."""
