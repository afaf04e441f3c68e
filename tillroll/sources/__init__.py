"""Readers and writers: Parquet tables, the rate seed, landing CSV files, sinks."""
