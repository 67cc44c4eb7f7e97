"""Batch jobs that compose operators into pipelines from a source to a target table."""
