"""End-to-end jobs. Each public job takes (spark, data_dir), reads the input
tables stored as ``<data_dir>/<table>.parquet`` and returns a DataFrame."""
