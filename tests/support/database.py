"""Source policy database for import tests: in-memory Derby embedded in Spark's JVM, with no port."""

from pathlib import Path

# Dummy credentials for tests only.
USER, PASSWORD = "app", "not-a-real-password"
