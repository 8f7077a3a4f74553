"""Readers and writers: Parquet tables, uploaded CSV/TSV files, CSV export."""
