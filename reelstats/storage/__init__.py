"""Storage for job results: scratch tables and Parquet tables that are safe to refresh."""
