"""Reading deliveries: Parquet tables, CSV files and zipped CSV exports."""
