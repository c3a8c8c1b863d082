"""Readers and writers: Parquet tables, saved HTML pages, CSV extracts and catalog tables."""
