"""Structured Streaming jobs, each resumable from its checkpoint."""
