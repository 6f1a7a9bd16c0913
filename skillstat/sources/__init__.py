"""Readers for landed data: Parquet tables, ZIP/CSV releases and HTML pages."""
