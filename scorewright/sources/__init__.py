"""Readers and writers: Parquet tables, raw CSV drops and the Bronze load."""
