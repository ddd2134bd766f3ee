"""Storage for intermediate results, job outputs and resumable job state."""
