"""DataFrame-to-DataFrame operators used to build jobs."""
