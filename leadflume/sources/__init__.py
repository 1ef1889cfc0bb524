"""Read extracts and persist results using Parquet, CSV and SQL warehouses."""
