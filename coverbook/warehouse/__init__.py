"""Warehouse table definitions, load jobs and tables maintained by incremental merges."""
