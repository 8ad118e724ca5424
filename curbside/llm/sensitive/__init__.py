"""Detect text spans that contain personal data (PII) or credentials."""
