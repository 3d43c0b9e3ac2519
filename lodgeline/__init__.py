"""Spark jobs that turn a paged feed of development applications into tested marts and reports."""

__version__ = "0.1.0"
