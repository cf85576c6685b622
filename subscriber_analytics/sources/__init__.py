"""Readers and writers: Parquet extracts, CSV files, document collections and exports."""
