"""Data quality reports that profile the raw tables and track what refinement changes or drops."""
