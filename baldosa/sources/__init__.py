"""Reading tables (Parquet, CSV, zipped CSV exports) and writing results."""
