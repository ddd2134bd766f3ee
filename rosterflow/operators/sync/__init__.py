"""Operators for the one-way sync from a contact database to a directory."""
