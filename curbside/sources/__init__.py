"""Readers for raw source files, downloads and input Parquet datasets."""
