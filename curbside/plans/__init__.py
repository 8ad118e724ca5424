"""Batch jobs that load trip files into tables."""
