"""Corpus preprocessing for language model training: filtering, deduplication and encoding.

Annotation operators add columns and return one row per input row. An input column with the same
name as an output column is overwritten; all others pass through unchanged.
"""
