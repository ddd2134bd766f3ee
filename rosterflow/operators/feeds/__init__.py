"""Operators over feed pages and feed entries."""
