"""Data quality checks for source files, row keys and trip values. None are enforced on load."""
