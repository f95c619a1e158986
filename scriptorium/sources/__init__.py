"""Readers and writers: Parquet tables, export file listings, XML documents, line datasets."""
