"""Spark jobs that turn news feeds into annotated, summarized articles."""

__version__ = "0.1.0"
