"""Find folders that are no longer referenced by any table or run.

The library only deletes data it created in the same run. Older folders may still have readers,
and their retention period is up to the operator, so they are listed rather than deleted.
"""

from pyspark.sql import SparkSession

from coverbook.operators.upserts import list_superseded_batches
from coverbook.sources.catalog import SUPERSEDED
from coverbook.sources.files import Location
from coverbook.warehouse.staging import superseded_states
from coverbook.warehouse.tables import STAGING


def list_superseded_folders(
    spark: SparkSession, base: str, work_base: str | None = None
) -> list[str]:
    """List replaced tables, archived fact partitions, compacted upsert batches and old run state."""
    root = Location(spark, base)
    upsert_tables = [
        path.removesuffix("/_commits") for path in root.folders("*/_commits")
    ]
    return [
        *root.folders(f"{SUPERSEDED}/*"),
        *[
            path
            for table in upsert_tables
            for path in list_superseded_batches(spark, table)
        ],
        *superseded_states(spark, work_base or f"{base}/{STAGING}"),
    ]
