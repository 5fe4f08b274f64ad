"""Data ingestion: policy database imports and readiness checks for daily extracts."""
