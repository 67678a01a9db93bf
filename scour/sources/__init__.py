"""Reading and writing tables: Parquet, CSV files and CSV lines kept as rows."""
