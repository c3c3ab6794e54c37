"""Readers for Parquet tables, CSV worksheets, XML rate documents and JSON records."""
