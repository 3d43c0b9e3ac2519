"""Readers for the input tables, the feed and its JSON responses."""
