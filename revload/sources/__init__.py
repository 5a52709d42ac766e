"""Data sources and storage: landed CSV files, Parquet extracts and the lakehouse."""
