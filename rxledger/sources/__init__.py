"""Data sources and sinks: Parquet, CSV, uploads, databases and table stores."""
