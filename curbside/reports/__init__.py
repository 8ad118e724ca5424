"""Analytical reports over trip records and the zone lookup."""
