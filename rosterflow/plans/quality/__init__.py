"""Data quality checks on dates, URLs and email addresses."""
