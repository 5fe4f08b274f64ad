"""I/O for Parquet folders, catalog tables, relational sources and small metadata records."""
