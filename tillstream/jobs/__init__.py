"""Batch jobs that load, repair, export and query the stored tables."""
