"""Readers and writers for CSV input files, Parquet datasets, versioned tables and text reports."""
