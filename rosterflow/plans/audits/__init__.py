"""Audits of the contact data, the directory and the change log."""
