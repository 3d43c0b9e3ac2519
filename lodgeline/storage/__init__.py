"""Storage for job outputs: published tables and intermediate results."""
