"""Readers and writers for Parquet tables, CSV files, scratch space and versioned state."""
