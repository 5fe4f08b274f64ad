"""Pipeline stages: cleanse, validate, deduplicate and enrich.

Each stage reads the previous stage's output folder. Each module also provides jobs that prepare
the stage's input from the raw tables, run the stage and return its persisted output.
"""
