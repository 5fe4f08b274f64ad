"""Structured Streaming jobs that update tables incrementally as raw files arrive.

The jobs use no watermarks, because corrections can arrive months late and must still be applied.
State is stored in upsert tables, which analysts query through the view that a job publishes.
Writes are keyed by batch ID, so they are idempotent when Spark replays a batch after a restart.
"""
