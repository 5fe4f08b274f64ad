"""Reports and data marts for analysts, built on the book's curated tables."""
