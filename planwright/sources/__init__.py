"""Table sources and sinks: Parquet folders, catalog tables and SQL databases."""
