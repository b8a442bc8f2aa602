"""Readers and writers: typed Parquet tables, received CSV files, report exports."""
