"""Models that estimate values missing from the records. They are descriptive and make no causal claims."""
