"""Readers and writers: Parquet tables with declared schemas and delimited text files."""
