"""Scratch storage in the shared checkpoint directory, where data survives executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from coverbook.sources.files import Location, OwnLocation
from coverbook.sources.folders import read_folder, replace_folder, overwrite_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local sessions fall back to a temporary directory; clusters must configure one explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_path: str | None = None) -> str:
    """Return ``output_path``, defaulting to a new folder in the checkpoint directory."""
    return output_path or new_folder(spark, "output").path


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing a table that is deleted on application exit.

    Unlike a checkpoint, Parquet supports column pruning and filter pushdown and has a known size.
    """
    return overwrite_folder(df, _new_temp_table_path(df.sparkSession))


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows matching ``condition`` during the write."""
    path = _new_temp_table_path(df.sparkSession)
    count = replace_folder(df, path, counting=condition)
    return read_folder(df.sparkSession, path, df.schema), count


def _new_temp_table_path(spark: SparkSession) -> str:
    folder = new_folder(spark, "work")
    folder.remove_at_exit()
    return folder.path


def new_folder(spark: SparkSession, label: str) -> OwnLocation:
    """Create a uniquely named folder in the checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)).new_folder(f"coverbook-{label}")
