"""Queries and bulk edits for feed service entries."""
