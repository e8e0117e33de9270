"""Sources and sinks: CSV and Parquet folders, session views, landed files, synthetic data."""
