"""Data sources and sinks: Parquet tables, CSV files and uploaded CSV text."""
