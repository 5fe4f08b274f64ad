"""Coverbook: a PySpark life insurance policy warehouse, from ingestion to reporting."""

__version__ = "0.1.0"
